-- Per car and file day: lines, odometer km and top speed.
WITH lines AS (
    SELECT DISTINCT source_file, line_no, car_id, mileage, speed FROM (
        SELECT source_file, line_no, car_id, mileage, speed FROM gps_rcar
        UNION ALL SELECT source_file, line_no, car_id, mileage, speed FROM gps_ecar)
    WHERE car_id IS NOT NULL
)
SELECT car_id, try_strptime(regexp_extract(source_file, '(\d{8})', 1), '%Y%m%d')::DATE AS file_day, CAST(count(*) AS BIGINT) AS pings,
       max(CASE WHEN NOT isnan(mileage) THEN mileage END) - min(CASE WHEN NOT isnan(mileage) THEN mileage END) AS km,
       max(CASE WHEN NOT isnan(speed) AND speed >= 0 THEN speed END) AS max_speed
FROM lines GROUP BY ALL
