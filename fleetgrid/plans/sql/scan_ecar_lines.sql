-- Distinct delivered ecar lines.
SELECT DISTINCT source_file, line_no, car_id, date_time, lat, lon, work_mode, mileage, speed, avg_fuel_consumption, system_mode FROM gps_ecar
