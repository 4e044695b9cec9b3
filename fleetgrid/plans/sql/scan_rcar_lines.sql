-- Distinct delivered rcar lines.
SELECT DISTINCT source_file, line_no, car_id, date_time, lat, lon, power_mode, mileage, speed, fuel_consumption FROM gps_rcar
