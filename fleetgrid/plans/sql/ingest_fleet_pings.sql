-- Typed, deduplicated pings with a fix and a readable time.
WITH lines AS (
    SELECT 'rcar' AS fleet, source_file, line_no, car_id, date_time, lat, lon, speed FROM gps_rcar
    UNION ALL
    SELECT 'ecar' AS fleet, source_file, line_no, car_id, date_time, lat, lon, speed FROM gps_ecar
), timed AS (
    SELECT DISTINCT fleet, source_file, line_no, try_strptime(regexp_extract(source_file, '(\d{8})', 1), '%Y%m%d')::DATE AS file_day, car_id,
           CASE WHEN regexp_full_match(trim(date_time), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
                THEN try_strptime(trim(date_time), '%Y-%m-%d %H:%M:%S') END AS ts, lat, lon, speed
    FROM lines WHERE lat > 0.1::DOUBLE AND lon > 0.1::DOUBLE AND NOT isnan(lat) AND NOT isnan(lon)
)
SELECT fleet, source_file, line_no, file_day, car_id, CAST(ts AS TIMESTAMP) AS date_time, lat, lon, speed FROM timed WHERE ts IS NOT NULL
