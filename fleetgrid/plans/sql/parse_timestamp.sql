-- Parsed ping time of every distinct line.
WITH lines AS (
    SELECT DISTINCT source_file, line_no, trim(date_time) AS t FROM (
        SELECT source_file, line_no, date_time FROM gps_rcar UNION ALL SELECT source_file, line_no, date_time FROM gps_ecar)
), parsed AS (
    SELECT source_file, line_no,
           CAST(CASE WHEN regexp_full_match(t, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END AS TIMESTAMP) AS ts
    FROM lines
)
SELECT source_file, line_no, ts, CAST(ts IS NOT NULL AS INTEGER) AS ok FROM parsed
