-- File days and the next 14 days whose weather is missing or unknown.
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
), days AS (
    SELECT DISTINCT file_day AS day FROM shard_files
    UNION
    SELECT CAST(d AS DATE) FROM (SELECT max(file_day) AS m FROM shard_files) x,
           range(x.m + INTERVAL 1 DAY, x.m + INTERVAL 15 DAY, INTERVAL 1 DAY) t(d)
)
SELECT d.day, CASE WHEN c.date IS NULL THEN 'missing' ELSE 'unknown_term' END AS reason, c.weather_condition AS condition
FROM days d LEFT JOIN codes c ON c.date = d.day
WHERE c.date IS NULL OR c.is_dry IS NULL
