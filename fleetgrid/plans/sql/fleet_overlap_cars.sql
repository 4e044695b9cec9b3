-- Car ids present in both fleets.
WITH r AS (SELECT DISTINCT source_file, line_no, car_id FROM gps_rcar WHERE car_id IS NOT NULL),
     e AS (SELECT DISTINCT source_file, line_no, car_id FROM gps_ecar WHERE car_id IS NOT NULL),
     rc AS (SELECT car_id, count(*) AS n, min(try_strptime(regexp_extract(source_file, '(\d{8})', 1), '%Y%m%d')::DATE) AS d0, max(try_strptime(regexp_extract(source_file, '(\d{8})', 1), '%Y%m%d')::DATE) AS d1 FROM r GROUP BY car_id),
     ec AS (SELECT car_id, count(*) AS n, min(try_strptime(regexp_extract(source_file, '(\d{8})', 1), '%Y%m%d')::DATE) AS d0, max(try_strptime(regexp_extract(source_file, '(\d{8})', 1), '%Y%m%d')::DATE) AS d1 FROM e GROUP BY car_id)
SELECT rc.car_id, CAST(rc.n AS BIGINT) AS rcar_lines, CAST(ec.n AS BIGINT) AS ecar_lines,
       least(rc.d0, ec.d0) AS first_day, greatest(rc.d1, ec.d1) AS last_day
FROM rc JOIN ec USING (car_id)
