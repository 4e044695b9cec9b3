-- Distinct cars per grid cell per service hour over every file day.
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
), visits AS (
    SELECT DISTINCT day, hour, car_id, qi, qj FROM cells
    WHERE hour BETWEEN 9 AND 22 AND day = file_day AND qi BETWEEN 0 AND 58 AND qj BETWEEN 0 AND 99
), density AS (
    SELECT day, hour, CAST(least(qi, 57) AS INTEGER) AS i, CAST(least(qj, 98) AS INTEGER) AS j,
           CAST(count(*) AS BIGINT) AS cars
    FROM visits GROUP BY ALL
), file_days AS (
    SELECT DISTINCT try_strptime(regexp_extract(source_file, '(\d{8})', 1), '%Y%m%d')::DATE AS day FROM (SELECT source_file FROM gps_rcar UNION ALL SELECT source_file FROM gps_ecar)
    WHERE try_strptime(regexp_extract(source_file, '(\d{8})', 1), '%Y%m%d')::DATE IS NOT NULL
), slots AS (
    SELECT day, CAST(h AS INTEGER) AS hour FROM file_days, range(9, 23) t(h)
), grid AS (
    SELECT CAST(a AS INTEGER) AS i, CAST(b AS INTEGER) AS j FROM range(0, 58) x(a), range(0, 99) y(b)
)
SELECT day, hour, i, j, cars FROM density
