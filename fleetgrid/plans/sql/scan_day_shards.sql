-- Lines of both fleets with fleet, file day and shard, copies kept.
WITH lines AS (
    SELECT 'rcar' AS fleet, source_file, line_no, car_id, date_time, lat, lon FROM gps_rcar
    UNION ALL
    SELECT 'ecar' AS fleet, source_file, line_no, car_id, date_time, lat, lon FROM gps_ecar
)
SELECT fleet, try_strptime(regexp_extract(source_file, '(\d{8})', 1), '%Y%m%d')::DATE AS file_day, TRY_CAST(NULLIF(regexp_extract(source_file, 'part(\d+)', 1), '') AS INTEGER) AS shard,
       source_file, line_no, car_id, date_time, lat, lon
FROM lines
