-- Every area paired with every slot of 2019-05-06..05-19, hours 9..22.
SELECT area_id, district, area_name, CAST(d AS DATE) AS day, CAST(h AS INTEGER) AS hour
FROM forecast_areas, range(DATE '2019-05-06', DATE '2019-05-20', INTERVAL 1 DAY) t(d), range(9, 23) u(h)
