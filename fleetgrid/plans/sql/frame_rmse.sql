-- Whole-frame RMSE of the weekday-hour-weather forecast per test slot.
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
), dry_terms(term, code) AS (
    VALUES ('晴', 1), ('多云', 1), ('阴', 1), ('小雨', 0), ('中雨', 0), ('大雨', 0), ('阵雨', 0), ('小雪', 0), ('中雪', 0), ('大雪', 0)
), wlog AS (
    SELECT TRY_CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) AS date, line_no, trim(weather_condition) AS weather_condition
    FROM weather_log
), wlatest AS (
    SELECT date, arg_max(weather_condition, line_no) AS weather_condition FROM wlog WHERE date IS NOT NULL GROUP BY date
), codes AS (
    SELECT w.date, w.weather_condition, CAST(d.code AS INTEGER) AS is_dry,
           CAST(CASE WHEN contains(w.weather_condition, '雨') THEN 1 ELSE 0 END AS INTEGER) AS is_rain
    FROM wlatest w LEFT JOIN dry_terms d ON d.term = w.weather_condition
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
            WHEN t.is_dry IS NOT NULL AND EXISTS (SELECT 1 FROM train x WHERE x.weekday = t.weekday AND x.hour = t.hour AND x.is_dry = t.is_dry) THEN 0
            WHEN EXISTS (SELECT 1 FROM train x WHERE x.weekday = t.weekday AND x.hour = t.hour) THEN 1
            WHEN EXISTS (SELECT 1 FROM train x WHERE x.hour = t.hour) THEN 2
            ELSE 3 END AS level FROM target t
), matched AS (
    SELECT l.day AS tday, l.hour AS thour, x.day, x.hour FROM lvl l JOIN train x ON (l.level = 0 AND x.weekday = l.weekday AND x.hour = l.hour AND x.is_dry = l.is_dry) OR (l.level = 1 AND x.weekday = l.weekday AND x.hour = l.hour) OR (l.level = 2 AND x.hour = l.hour) OR l.level = 3
), nslots AS (
    SELECT tday, thour, count(*) AS n FROM matched GROUP BY ALL
), sums AS (
    SELECT m.tday, m.thour, d.i, d.j, sum(d.cars) AS total
    FROM matched m JOIN density d ON d.day = m.day AND d.hour = m.hour GROUP BY ALL
), pred AS (
    SELECT s.tday AS day, s.thour AS hour, s.i, s.j, s.total / n.n AS mean, CAST(s.total // n.n AS INTEGER) AS prediction
    FROM sums s JOIN nslots n USING (tday, thour)
), res AS (
    SELECT coalesce(f.day, a.day) AS day, coalesce(f.hour, a.hour) AS hour, coalesce(f.i, a.i) AS i, coalesce(f.j, a.j) AS j,
           CAST(coalesce(f.prediction, 0) AS BIGINT) AS predicted, CAST(coalesce(a.cars, 0) AS BIGINT) AS actual
    FROM (SELECT * FROM pred WHERE prediction <> 0) f
    FULL JOIN (SELECT * FROM density WHERE day BETWEEN DATE '2019-04-29' AND DATE '2019-05-05') a
      ON f.day = a.day AND f.hour = a.hour AND f.i = a.i AND f.j = a.j
    WHERE coalesce(f.day, a.day) BETWEEN DATE '2019-04-29' AND DATE '2019-05-05'
), sse AS (
    SELECT t.day, t.hour, coalesce(sum(CAST((r.predicted - r.actual) * (r.predicted - r.actual) AS DOUBLE)), 0) AS sse
    FROM target t LEFT JOIN res r ON r.day = t.day AND r.hour = t.hour GROUP BY ALL
)
SELECT day, hour, sqrt(sse / 5742.0) AS rmse FROM sse
