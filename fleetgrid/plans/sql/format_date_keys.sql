-- Text keys of each file day.
SELECT DISTINCT file_day, strftime(file_day, '%Y%m%d') AS ymd, strftime(file_day, '%Y-%m-%d') AS iso, strftime(file_day, '%Y%m') AS ym
FROM shard_files
