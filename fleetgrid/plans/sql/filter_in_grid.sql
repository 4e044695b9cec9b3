-- Pings on the grid with raw and folded indexes.
WITH lines AS (
    SELECT 'rcar' AS fleet, source_file, line_no, car_id, date_time, lat, lon FROM gps_rcar
    UNION ALL
    SELECT 'ecar' AS fleet, source_file, line_no, car_id, date_time, lat, lon FROM gps_ecar
), pings AS (
    SELECT DISTINCT fleet, source_file, line_no, car_id, ts, lat, lon,
           CAST(ts AS DATE) AS day, CAST(hour(ts) AS INTEGER) AS hour, try_strptime(regexp_extract(source_file, '(\d{8})', 1), '%Y%m%d')::DATE AS file_day
    FROM (SELECT *, CASE WHEN regexp_full_match(date_time, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM lines WHERE lat > 0.1::DOUBLE AND lon > 0.1::DOUBLE AND NOT isnan(lat) AND NOT isnan(lon))
    WHERE ts IS NOT NULL
), cells AS (
    SELECT CAST(trunc((lat - 31.1::DOUBLE) / 0.005::DOUBLE) AS INTEGER) AS qi,
           CAST(trunc((lon - 121.3::DOUBLE) / 0.005::DOUBLE) AS INTEGER) AS qj, *
    FROM pings
)
SELECT source_file, line_no, qi, qj, CAST(least(qi, 57) AS INTEGER) AS i, CAST(least(qj, 98) AS INTEGER) AS j
FROM cells WHERE qi BETWEEN 0 AND 58 AND qj BETWEEN 0 AND 99
