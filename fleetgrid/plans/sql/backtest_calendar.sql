-- Weekday-hour mean frames on 28 days, region RMSE per test slot.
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
), codes AS (SELECT CAST(NULL AS DATE) AS date, CAST(NULL AS INTEGER) AS is_dry WHERE false), areas AS (
    SELECT area_id, district, area_name,
           CASE WHEN len(string_split(latitude_range, '~')) = 2 THEN TRY_CAST(trim(string_split(latitude_range, '~')[1]) AS DOUBLE) END AS la0,
           CASE WHEN len(string_split(latitude_range, '~')) = 2 THEN TRY_CAST(trim(string_split(latitude_range, '~')[2]) AS DOUBLE) END AS la1,
           CASE WHEN len(string_split(longitude_range, '~')) = 2 THEN TRY_CAST(trim(string_split(longitude_range, '~')[1]) AS DOUBLE) END AS lo0,
           CASE WHEN len(string_split(longitude_range, '~')) = 2 THEN TRY_CAST(trim(string_split(longitude_range, '~')[2]) AS DOUBLE) END AS lo1
    FROM forecast_areas
), parsed AS (
    SELECT area_id, district, area_name,
           CASE WHEN la0 IS NOT NULL AND la1 IS NOT NULL THEN la0 END AS lat_lo,
           CASE WHEN la0 IS NOT NULL AND la1 IS NOT NULL THEN la1 END AS lat_hi,
           CASE WHEN lo0 IS NOT NULL AND lo1 IS NOT NULL THEN lo0 END AS lon_lo,
           CASE WHEN lo0 IS NOT NULL AND lo1 IS NOT NULL THEN lo1 END AS lon_hi
    FROM areas
), area_points AS (
    SELECT *, (lat_lo + lat_hi) / 2.0 AS lat_mid, (lon_lo + lon_hi) / 2.0 AS lon_mid FROM parsed
), area_raw AS (
    SELECT *,
           CAST(trunc((lat_mid - 31.1::DOUBLE) / 0.005::DOUBLE) AS INTEGER) AS ci0,
           CAST(trunc((lon_mid - 121.3::DOUBLE) / 0.005::DOUBLE) AS INTEGER) AS cj0,
           CAST(trunc((lat_lo - 31.1::DOUBLE) / 0.005::DOUBLE) AS INTEGER) AS ki0,
           CAST(trunc((lon_lo - 121.3::DOUBLE) / 0.005::DOUBLE) AS INTEGER) AS kj0
    FROM area_points
), area_cells AS (
    SELECT area_id, district, area_name, lat_mid, lon_mid,
           CASE WHEN ci0 BETWEEN 0 AND 57 AND cj0 BETWEEN 0 AND 98 THEN ci0 END AS center_i,
           CASE WHEN ci0 BETWEEN 0 AND 57 AND cj0 BETWEEN 0 AND 98 THEN cj0 END AS center_j,
           CASE WHEN ki0 BETWEEN 0 AND 57 AND kj0 BETWEEN 0 AND 98 THEN ki0 END AS corner_i,
           CASE WHEN ki0 BETWEEN 0 AND 57 AND kj0 BETWEEN 0 AND 98 THEN kj0 END AS corner_j
    FROM area_raw
), train AS (
    SELECT s.day, s.hour, CAST(isodow(s.day) - 1 AS INTEGER) AS weekday, c.is_dry
    FROM slots s LEFT JOIN codes c ON c.date = s.day
    WHERE s.day BETWEEN DATE '2019-04-01' AND DATE '2019-04-28'
), target AS (
    SELECT CAST(d AS DATE) AS day, CAST(h AS INTEGER) AS hour, CAST(isodow(CAST(d AS DATE)) - 1 AS INTEGER) AS weekday, c.is_dry
    FROM range(DATE '2019-04-29', DATE '2019-05-06', INTERVAL 1 DAY) t(d) CROSS JOIN range(9, 23) u(h)
    LEFT JOIN codes c ON c.date = CAST(d AS DATE)
), lvl AS (
    SELECT t.*, CASE
            WHEN EXISTS (SELECT 1 FROM train x WHERE x.weekday = t.weekday AND x.hour = t.hour) THEN 1
            ELSE 2 END AS level FROM target t
), matched AS (
    SELECT l.day AS tday, l.hour AS thour, x.day, x.hour FROM lvl l JOIN train x ON (l.level = 1 AND x.weekday = l.weekday AND x.hour = l.hour) OR (l.level = 2 AND x.hour = l.hour)
), nslots AS (
    SELECT tday, thour, count(*) AS n FROM matched GROUP BY ALL
), sums AS (
    SELECT m.tday, m.thour, d.i, d.j, sum(d.cars) AS total
    FROM matched m JOIN density d ON d.day = m.day AND d.hour = m.hour GROUP BY ALL
), pred AS (
    SELECT s.tday AS day, s.thour AS hour, s.i, s.j, s.total / n.n AS mean, CAST(s.total // n.n AS INTEGER) AS prediction
    FROM sums s JOIN nslots n USING (tday, thour)
), tslots AS (
    SELECT CAST(d AS DATE) AS day, CAST(h AS INTEGER) AS hour
    FROM range(DATE '2019-04-29', DATE '2019-05-06', INTERVAL 1 DAY) t(d) CROSS JOIN range(9, 23) u(h)
), scored AS (
    SELECT t.day, t.hour, a.area_id, coalesce(pr.prediction, 0) AS p, coalesce(ac.cars, 0) AS a
    FROM tslots t CROSS JOIN (SELECT area_id, center_i AS i, center_j AS j FROM area_cells WHERE center_i IS NOT NULL) a
    LEFT JOIN pred pr ON pr.day = t.day AND pr.hour = t.hour AND pr.i = a.i AND pr.j = a.j
    LEFT JOIN density ac ON ac.day = t.day AND ac.hour = t.hour AND ac.i = a.i AND ac.j = a.j
), per_slot AS (
    SELECT day, hour, CAST(count(*) AS BIGINT) AS n_areas, sqrt(avg(CAST((p - a) * (p - a) AS DOUBLE))) AS rmse
    FROM scored GROUP BY ALL
)
SELECT day, hour, n_areas, rmse FROM per_slot
