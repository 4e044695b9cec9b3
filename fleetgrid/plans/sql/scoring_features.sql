-- Scaled calendar and weather features of 2019-05-06..05-19, hours 9..22.
WITH dry_terms(term, code) AS (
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
), slots AS (
    SELECT CAST(d AS DATE) AS day, CAST(h AS INTEGER) AS hour
    FROM range(DATE '2019-05-06', DATE '2019-05-20', INTERVAL 1 DAY) t(d), range(9, 23) u(h)
)
SELECT s.day, s.hour, (s.hour - 8) / 14.0 AS hour_scaled, (isodow(s.day) - 1 + 1) / 7.0 AS weekday_scaled, c.is_dry
FROM slots s LEFT JOIN codes c ON c.date = s.day
