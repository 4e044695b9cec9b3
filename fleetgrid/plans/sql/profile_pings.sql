-- Count, mean, sample deviation, min, exact quartiles and max of the numeric ping columns.
SELECT 'rcar' AS fleet, 'raw' AS stage, 'lat' AS column_name, CAST(count(CASE WHEN NOT isnan(lat) THEN lat END) AS BIGINT) AS n,
       avg(CASE WHEN NOT isnan(lat) THEN lat END) AS mean, stddev_samp(CASE WHEN NOT isnan(lat) THEN lat END) AS std, min(CASE WHEN NOT isnan(lat) THEN lat END) AS min,
       quantile_cont(CASE WHEN NOT isnan(lat) THEN lat END, 0.25) AS p25, quantile_cont(CASE WHEN NOT isnan(lat) THEN lat END, 0.5) AS p50, quantile_cont(CASE WHEN NOT isnan(lat) THEN lat END, 0.75) AS p75, max(CASE WHEN NOT isnan(lat) THEN lat END) AS max
FROM gps_rcar WHERE true
UNION ALL
SELECT 'rcar' AS fleet, 'raw' AS stage, 'lon' AS column_name, CAST(count(CASE WHEN NOT isnan(lon) THEN lon END) AS BIGINT) AS n,
       avg(CASE WHEN NOT isnan(lon) THEN lon END) AS mean, stddev_samp(CASE WHEN NOT isnan(lon) THEN lon END) AS std, min(CASE WHEN NOT isnan(lon) THEN lon END) AS min,
       quantile_cont(CASE WHEN NOT isnan(lon) THEN lon END, 0.25) AS p25, quantile_cont(CASE WHEN NOT isnan(lon) THEN lon END, 0.5) AS p50, quantile_cont(CASE WHEN NOT isnan(lon) THEN lon END, 0.75) AS p75, max(CASE WHEN NOT isnan(lon) THEN lon END) AS max
FROM gps_rcar WHERE true
UNION ALL
SELECT 'rcar' AS fleet, 'raw' AS stage, 'mileage' AS column_name, CAST(count(CASE WHEN NOT isnan(mileage) THEN mileage END) AS BIGINT) AS n,
       avg(CASE WHEN NOT isnan(mileage) THEN mileage END) AS mean, stddev_samp(CASE WHEN NOT isnan(mileage) THEN mileage END) AS std, min(CASE WHEN NOT isnan(mileage) THEN mileage END) AS min,
       quantile_cont(CASE WHEN NOT isnan(mileage) THEN mileage END, 0.25) AS p25, quantile_cont(CASE WHEN NOT isnan(mileage) THEN mileage END, 0.5) AS p50, quantile_cont(CASE WHEN NOT isnan(mileage) THEN mileage END, 0.75) AS p75, max(CASE WHEN NOT isnan(mileage) THEN mileage END) AS max
FROM gps_rcar WHERE true
UNION ALL
SELECT 'rcar' AS fleet, 'raw' AS stage, 'speed' AS column_name, CAST(count(CASE WHEN NOT isnan(speed) THEN speed END) AS BIGINT) AS n,
       avg(CASE WHEN NOT isnan(speed) THEN speed END) AS mean, stddev_samp(CASE WHEN NOT isnan(speed) THEN speed END) AS std, min(CASE WHEN NOT isnan(speed) THEN speed END) AS min,
       quantile_cont(CASE WHEN NOT isnan(speed) THEN speed END, 0.25) AS p25, quantile_cont(CASE WHEN NOT isnan(speed) THEN speed END, 0.5) AS p50, quantile_cont(CASE WHEN NOT isnan(speed) THEN speed END, 0.75) AS p75, max(CASE WHEN NOT isnan(speed) THEN speed END) AS max
FROM gps_rcar WHERE true
UNION ALL
SELECT 'rcar' AS fleet, 'clean' AS stage, 'lat' AS column_name, CAST(count(CASE WHEN NOT isnan(lat) THEN lat END) AS BIGINT) AS n,
       avg(CASE WHEN NOT isnan(lat) THEN lat END) AS mean, stddev_samp(CASE WHEN NOT isnan(lat) THEN lat END) AS std, min(CASE WHEN NOT isnan(lat) THEN lat END) AS min,
       quantile_cont(CASE WHEN NOT isnan(lat) THEN lat END, 0.25) AS p25, quantile_cont(CASE WHEN NOT isnan(lat) THEN lat END, 0.5) AS p50, quantile_cont(CASE WHEN NOT isnan(lat) THEN lat END, 0.75) AS p75, max(CASE WHEN NOT isnan(lat) THEN lat END) AS max
FROM gps_rcar WHERE lat > 0.1::DOUBLE AND lon > 0.1::DOUBLE AND NOT isnan(lat) AND NOT isnan(lon)
UNION ALL
SELECT 'rcar' AS fleet, 'clean' AS stage, 'lon' AS column_name, CAST(count(CASE WHEN NOT isnan(lon) THEN lon END) AS BIGINT) AS n,
       avg(CASE WHEN NOT isnan(lon) THEN lon END) AS mean, stddev_samp(CASE WHEN NOT isnan(lon) THEN lon END) AS std, min(CASE WHEN NOT isnan(lon) THEN lon END) AS min,
       quantile_cont(CASE WHEN NOT isnan(lon) THEN lon END, 0.25) AS p25, quantile_cont(CASE WHEN NOT isnan(lon) THEN lon END, 0.5) AS p50, quantile_cont(CASE WHEN NOT isnan(lon) THEN lon END, 0.75) AS p75, max(CASE WHEN NOT isnan(lon) THEN lon END) AS max
FROM gps_rcar WHERE lat > 0.1::DOUBLE AND lon > 0.1::DOUBLE AND NOT isnan(lat) AND NOT isnan(lon)
UNION ALL
SELECT 'rcar' AS fleet, 'clean' AS stage, 'mileage' AS column_name, CAST(count(CASE WHEN NOT isnan(mileage) THEN mileage END) AS BIGINT) AS n,
       avg(CASE WHEN NOT isnan(mileage) THEN mileage END) AS mean, stddev_samp(CASE WHEN NOT isnan(mileage) THEN mileage END) AS std, min(CASE WHEN NOT isnan(mileage) THEN mileage END) AS min,
       quantile_cont(CASE WHEN NOT isnan(mileage) THEN mileage END, 0.25) AS p25, quantile_cont(CASE WHEN NOT isnan(mileage) THEN mileage END, 0.5) AS p50, quantile_cont(CASE WHEN NOT isnan(mileage) THEN mileage END, 0.75) AS p75, max(CASE WHEN NOT isnan(mileage) THEN mileage END) AS max
FROM gps_rcar WHERE lat > 0.1::DOUBLE AND lon > 0.1::DOUBLE AND NOT isnan(lat) AND NOT isnan(lon)
UNION ALL
SELECT 'rcar' AS fleet, 'clean' AS stage, 'speed' AS column_name, CAST(count(CASE WHEN NOT isnan(speed) THEN speed END) AS BIGINT) AS n,
       avg(CASE WHEN NOT isnan(speed) THEN speed END) AS mean, stddev_samp(CASE WHEN NOT isnan(speed) THEN speed END) AS std, min(CASE WHEN NOT isnan(speed) THEN speed END) AS min,
       quantile_cont(CASE WHEN NOT isnan(speed) THEN speed END, 0.25) AS p25, quantile_cont(CASE WHEN NOT isnan(speed) THEN speed END, 0.5) AS p50, quantile_cont(CASE WHEN NOT isnan(speed) THEN speed END, 0.75) AS p75, max(CASE WHEN NOT isnan(speed) THEN speed END) AS max
FROM gps_rcar WHERE lat > 0.1::DOUBLE AND lon > 0.1::DOUBLE AND NOT isnan(lat) AND NOT isnan(lon)
UNION ALL
SELECT 'ecar' AS fleet, 'raw' AS stage, 'lat' AS column_name, CAST(count(CASE WHEN NOT isnan(lat) THEN lat END) AS BIGINT) AS n,
       avg(CASE WHEN NOT isnan(lat) THEN lat END) AS mean, stddev_samp(CASE WHEN NOT isnan(lat) THEN lat END) AS std, min(CASE WHEN NOT isnan(lat) THEN lat END) AS min,
       quantile_cont(CASE WHEN NOT isnan(lat) THEN lat END, 0.25) AS p25, quantile_cont(CASE WHEN NOT isnan(lat) THEN lat END, 0.5) AS p50, quantile_cont(CASE WHEN NOT isnan(lat) THEN lat END, 0.75) AS p75, max(CASE WHEN NOT isnan(lat) THEN lat END) AS max
FROM gps_ecar WHERE true
UNION ALL
SELECT 'ecar' AS fleet, 'raw' AS stage, 'lon' AS column_name, CAST(count(CASE WHEN NOT isnan(lon) THEN lon END) AS BIGINT) AS n,
       avg(CASE WHEN NOT isnan(lon) THEN lon END) AS mean, stddev_samp(CASE WHEN NOT isnan(lon) THEN lon END) AS std, min(CASE WHEN NOT isnan(lon) THEN lon END) AS min,
       quantile_cont(CASE WHEN NOT isnan(lon) THEN lon END, 0.25) AS p25, quantile_cont(CASE WHEN NOT isnan(lon) THEN lon END, 0.5) AS p50, quantile_cont(CASE WHEN NOT isnan(lon) THEN lon END, 0.75) AS p75, max(CASE WHEN NOT isnan(lon) THEN lon END) AS max
FROM gps_ecar WHERE true
UNION ALL
SELECT 'ecar' AS fleet, 'raw' AS stage, 'mileage' AS column_name, CAST(count(CASE WHEN NOT isnan(mileage) THEN mileage END) AS BIGINT) AS n,
       avg(CASE WHEN NOT isnan(mileage) THEN mileage END) AS mean, stddev_samp(CASE WHEN NOT isnan(mileage) THEN mileage END) AS std, min(CASE WHEN NOT isnan(mileage) THEN mileage END) AS min,
       quantile_cont(CASE WHEN NOT isnan(mileage) THEN mileage END, 0.25) AS p25, quantile_cont(CASE WHEN NOT isnan(mileage) THEN mileage END, 0.5) AS p50, quantile_cont(CASE WHEN NOT isnan(mileage) THEN mileage END, 0.75) AS p75, max(CASE WHEN NOT isnan(mileage) THEN mileage END) AS max
FROM gps_ecar WHERE true
UNION ALL
SELECT 'ecar' AS fleet, 'raw' AS stage, 'speed' AS column_name, CAST(count(CASE WHEN NOT isnan(speed) THEN speed END) AS BIGINT) AS n,
       avg(CASE WHEN NOT isnan(speed) THEN speed END) AS mean, stddev_samp(CASE WHEN NOT isnan(speed) THEN speed END) AS std, min(CASE WHEN NOT isnan(speed) THEN speed END) AS min,
       quantile_cont(CASE WHEN NOT isnan(speed) THEN speed END, 0.25) AS p25, quantile_cont(CASE WHEN NOT isnan(speed) THEN speed END, 0.5) AS p50, quantile_cont(CASE WHEN NOT isnan(speed) THEN speed END, 0.75) AS p75, max(CASE WHEN NOT isnan(speed) THEN speed END) AS max
FROM gps_ecar WHERE true
UNION ALL
SELECT 'ecar' AS fleet, 'clean' AS stage, 'lat' AS column_name, CAST(count(CASE WHEN NOT isnan(lat) THEN lat END) AS BIGINT) AS n,
       avg(CASE WHEN NOT isnan(lat) THEN lat END) AS mean, stddev_samp(CASE WHEN NOT isnan(lat) THEN lat END) AS std, min(CASE WHEN NOT isnan(lat) THEN lat END) AS min,
       quantile_cont(CASE WHEN NOT isnan(lat) THEN lat END, 0.25) AS p25, quantile_cont(CASE WHEN NOT isnan(lat) THEN lat END, 0.5) AS p50, quantile_cont(CASE WHEN NOT isnan(lat) THEN lat END, 0.75) AS p75, max(CASE WHEN NOT isnan(lat) THEN lat END) AS max
FROM gps_ecar WHERE lat > 0.1::DOUBLE AND lon > 0.1::DOUBLE AND NOT isnan(lat) AND NOT isnan(lon)
UNION ALL
SELECT 'ecar' AS fleet, 'clean' AS stage, 'lon' AS column_name, CAST(count(CASE WHEN NOT isnan(lon) THEN lon END) AS BIGINT) AS n,
       avg(CASE WHEN NOT isnan(lon) THEN lon END) AS mean, stddev_samp(CASE WHEN NOT isnan(lon) THEN lon END) AS std, min(CASE WHEN NOT isnan(lon) THEN lon END) AS min,
       quantile_cont(CASE WHEN NOT isnan(lon) THEN lon END, 0.25) AS p25, quantile_cont(CASE WHEN NOT isnan(lon) THEN lon END, 0.5) AS p50, quantile_cont(CASE WHEN NOT isnan(lon) THEN lon END, 0.75) AS p75, max(CASE WHEN NOT isnan(lon) THEN lon END) AS max
FROM gps_ecar WHERE lat > 0.1::DOUBLE AND lon > 0.1::DOUBLE AND NOT isnan(lat) AND NOT isnan(lon)
UNION ALL
SELECT 'ecar' AS fleet, 'clean' AS stage, 'mileage' AS column_name, CAST(count(CASE WHEN NOT isnan(mileage) THEN mileage END) AS BIGINT) AS n,
       avg(CASE WHEN NOT isnan(mileage) THEN mileage END) AS mean, stddev_samp(CASE WHEN NOT isnan(mileage) THEN mileage END) AS std, min(CASE WHEN NOT isnan(mileage) THEN mileage END) AS min,
       quantile_cont(CASE WHEN NOT isnan(mileage) THEN mileage END, 0.25) AS p25, quantile_cont(CASE WHEN NOT isnan(mileage) THEN mileage END, 0.5) AS p50, quantile_cont(CASE WHEN NOT isnan(mileage) THEN mileage END, 0.75) AS p75, max(CASE WHEN NOT isnan(mileage) THEN mileage END) AS max
FROM gps_ecar WHERE lat > 0.1::DOUBLE AND lon > 0.1::DOUBLE AND NOT isnan(lat) AND NOT isnan(lon)
UNION ALL
SELECT 'ecar' AS fleet, 'clean' AS stage, 'speed' AS column_name, CAST(count(CASE WHEN NOT isnan(speed) THEN speed END) AS BIGINT) AS n,
       avg(CASE WHEN NOT isnan(speed) THEN speed END) AS mean, stddev_samp(CASE WHEN NOT isnan(speed) THEN speed END) AS std, min(CASE WHEN NOT isnan(speed) THEN speed END) AS min,
       quantile_cont(CASE WHEN NOT isnan(speed) THEN speed END, 0.25) AS p25, quantile_cont(CASE WHEN NOT isnan(speed) THEN speed END, 0.5) AS p50, quantile_cont(CASE WHEN NOT isnan(speed) THEN speed END, 0.75) AS p75, max(CASE WHEN NOT isnan(speed) THEN speed END) AS max
FROM gps_ecar WHERE lat > 0.1::DOUBLE AND lon > 0.1::DOUBLE AND NOT isnan(lat) AND NOT isnan(lon)
