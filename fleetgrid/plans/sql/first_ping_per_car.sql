-- Each car's first line per (day, hour 0..23).
WITH lines AS (
    SELECT 'rcar' AS fleet, source_file, line_no, car_id, date_time, lat, lon FROM gps_rcar
    UNION ALL
    SELECT 'ecar' AS fleet, source_file, line_no, car_id, date_time, lat, lon FROM gps_ecar
), pings AS (
    SELECT DISTINCT fleet, source_file, line_no, car_id, ts, lat, lon,
           CAST(ts AS DATE) AS day, CAST(hour(ts) AS INTEGER) AS hour, try_strptime(regexp_extract(source_file, '(\d{8})', 1), '%Y%m%d')::DATE AS file_day
    FROM (SELECT *, CASE WHEN regexp_full_match(date_time, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM lines WHERE lat > 0.1::DOUBLE AND lon > 0.1::DOUBLE AND NOT isnan(lat) AND NOT isnan(lon))
    WHERE ts IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY day, hour, car_id ORDER BY source_file, line_no) AS rn FROM pings
)
SELECT day, hour, car_id, source_file, line_no, CAST(ts AS TIMESTAMP) AS date_time, lat, lon FROM ranked WHERE rn = 1
