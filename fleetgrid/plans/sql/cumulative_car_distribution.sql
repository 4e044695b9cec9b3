-- Per hour with at least 2 cars, joint cumulative count of first positions on 50x50 bins.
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
), firsts AS (
    SELECT day, hour, car_id, CAST(CASE WHEN lat >= 30.0::DOUBLE AND lat <= 32.1::DOUBLE THEN least(greatest(CASE WHEN lat < 30.0::DOUBLE + CAST(floor((lat - 30.0::DOUBLE) / ((32.1::DOUBLE - 30.0::DOUBLE) / 50.0)) AS INTEGER) * ((32.1::DOUBLE - 30.0::DOUBLE) / 50.0) THEN CAST(floor((lat - 30.0::DOUBLE) / ((32.1::DOUBLE - 30.0::DOUBLE) / 50.0)) AS INTEGER) - 1 WHEN lat >= 30.0::DOUBLE + (CAST(floor((lat - 30.0::DOUBLE) / ((32.1::DOUBLE - 30.0::DOUBLE) / 50.0)) AS INTEGER) + 1) * ((32.1::DOUBLE - 30.0::DOUBLE) / 50.0) THEN CAST(floor((lat - 30.0::DOUBLE) / ((32.1::DOUBLE - 30.0::DOUBLE) / 50.0)) AS INTEGER) + 1 ELSE CAST(floor((lat - 30.0::DOUBLE) / ((32.1::DOUBLE - 30.0::DOUBLE) / 50.0)) AS INTEGER) END, 0), 49) END AS INTEGER) AS a, CAST(CASE WHEN lon >= 117.0::DOUBLE AND lon <= 122.0::DOUBLE THEN least(greatest(CASE WHEN lon < 117.0::DOUBLE + CAST(floor((lon - 117.0::DOUBLE) / ((122.0::DOUBLE - 117.0::DOUBLE) / 50.0)) AS INTEGER) * ((122.0::DOUBLE - 117.0::DOUBLE) / 50.0) THEN CAST(floor((lon - 117.0::DOUBLE) / ((122.0::DOUBLE - 117.0::DOUBLE) / 50.0)) AS INTEGER) - 1 WHEN lon >= 117.0::DOUBLE + (CAST(floor((lon - 117.0::DOUBLE) / ((122.0::DOUBLE - 117.0::DOUBLE) / 50.0)) AS INTEGER) + 1) * ((122.0::DOUBLE - 117.0::DOUBLE) / 50.0) THEN CAST(floor((lon - 117.0::DOUBLE) / ((122.0::DOUBLE - 117.0::DOUBLE) / 50.0)) AS INTEGER) + 1 ELSE CAST(floor((lon - 117.0::DOUBLE) / ((122.0::DOUBLE - 117.0::DOUBLE) / 50.0)) AS INTEGER) END, 0), 49) END AS INTEGER) AS b FROM ranked WHERE rn = 1
), kept AS (
    SELECT day, hour FROM firsts GROUP BY day, hour HAVING count(*) >= 2
), hist AS (
    SELECT day, hour, a, b, count(*) AS cars FROM firsts WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY ALL
), dense AS (
    SELECT k.day, k.hour, CAST(x AS INTEGER) AS a, CAST(y AS INTEGER) AS b, coalesce(h.cars, 0) AS cars
    FROM kept k CROSS JOIN range(0, 50) t(x) CROSS JOIN range(0, 50) u(y)
    LEFT JOIN hist h ON h.day = k.day AND h.hour = k.hour AND h.a = x AND h.b = y
), rs AS (SELECT *, sum(cars) OVER (PARTITION BY day, hour, a ORDER BY b) AS r FROM dense)
SELECT day, hour, a, b,
       30.0::DOUBLE + a * ((32.1::DOUBLE - 30.0::DOUBLE) / 50.0) + ((32.1::DOUBLE - 30.0::DOUBLE) / 50.0) / 2 AS lat_center,
       117.0::DOUBLE + b * ((122.0::DOUBLE - 117.0::DOUBLE) / 50.0) + ((122.0::DOUBLE - 117.0::DOUBLE) / 50.0) / 2 AS lon_center,
       CAST(sum(r) OVER (PARTITION BY day, hour, b ORDER BY a) AS BIGINT) AS cum_cars
FROM rs
