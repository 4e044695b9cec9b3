-- Delivered shard files checked against the delivery listing.
WITH found AS (
    SELECT source_file AS file_name, count(*) AS found_lines, count(DISTINCT line_no) AS distinct_lines
    FROM (SELECT source_file, line_no FROM gps_rcar UNION ALL SELECT source_file, line_no FROM gps_ecar) GROUP BY 1
), listed AS (
    SELECT file_name, count(*) AS deliveries, arg_max(n_lines, received_at) AS expected_lines,
           min(received_at) AS first_received, max(received_at) AS last_received, min(file_day) AS file_day
    FROM shard_files GROUP BY 1
), names AS (SELECT file_name FROM found UNION SELECT file_name FROM listed)
SELECT n.file_name,
       CAST(l.file_name IS NOT NULL AS INTEGER) AS listed,
       CAST(coalesce(l.deliveries, 0) AS BIGINT) AS deliveries,
       CAST(l.expected_lines AS BIGINT) AS expected_lines,
       CAST(coalesce(f.found_lines, 0) AS BIGINT) AS found_lines,
       CAST(coalesce(f.distinct_lines, 0) AS BIGINT) AS distinct_lines,
       CAST(coalesce(f.found_lines, 0) - coalesce(f.distinct_lines, 0) AS BIGINT) AS repeated_lines,
       CAST(l.first_received AS TIMESTAMP) AS first_received, CAST(l.last_received AS TIMESTAMP) AS last_received,
       CAST(CASE WHEN l.file_name IS NOT NULL THEN greatest(date_diff('day', l.file_day, CAST(l.first_received AS DATE)) - 1, 0) END AS INTEGER) AS days_late,
       CASE WHEN l.file_name IS NOT NULL AND coalesce(f.found_lines, 0) = 0 THEN 'missing'
            WHEN l.file_name IS NULL THEN 'unlisted'
            WHEN coalesce(f.found_lines, 0) <> l.expected_lines THEN 'count_mismatch'
            ELSE 'ok' END AS status
FROM names n LEFT JOIN listed l USING (file_name) LEFT JOIN found f USING (file_name)
