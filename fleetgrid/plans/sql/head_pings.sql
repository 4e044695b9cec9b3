-- First five distinct rcar lines by (source_file, line_no).
SELECT * FROM (SELECT DISTINCT source_file, line_no, car_id, date_time, lat, lon, power_mode, mileage, speed, fuel_consumption FROM gps_rcar)
ORDER BY source_file, line_no LIMIT 5
