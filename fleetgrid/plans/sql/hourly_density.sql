-- Distinct cars per grid cell per service hour (DuckDB), over views gps_rcar and gps_ecar.
WITH lines AS (
    SELECT source_file, car_id, date_time, lat, lon FROM gps_rcar
    UNION ALL
    SELECT source_file, car_id, date_time, lat, lon FROM gps_ecar
), fixed AS (
    SELECT *,
           CASE WHEN regexp_full_match(date_time, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
                THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END AS ts,
           try_strptime(regexp_extract(source_file, '(\d{8})', 1), '%Y%m%d')::DATE AS file_day
    FROM lines
    WHERE lat > 0.1::DOUBLE AND lon > 0.1::DOUBLE AND NOT isnan(lat) AND NOT isnan(lon)
), visits AS (
    SELECT DISTINCT CAST(ts AS DATE) AS day, CAST(hour(ts) AS INTEGER) AS hour, car_id,
           CAST(trunc((lat - 31.1::DOUBLE) / 0.005::DOUBLE) AS INTEGER) AS qi,
           CAST(trunc((lon - 121.3::DOUBLE) / 0.005::DOUBLE) AS INTEGER) AS qj
    FROM fixed
    WHERE ts IS NOT NULL AND hour(ts) BETWEEN 9 AND 22 AND CAST(ts AS DATE) = file_day
)
SELECT day, hour, CAST(least(qi, 57) AS INTEGER) AS i, CAST(least(qj, 98) AS INTEGER) AS j,
       CAST(count(*) AS BIGINT) AS cars
FROM visits
WHERE qi BETWEEN 0 AND 58 AND qj BETWEEN 0 AND 99
GROUP BY ALL
