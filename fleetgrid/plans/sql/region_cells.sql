-- Centre and lower-corner cells of each area.
WITH areas AS (
    SELECT area_id, district, area_name,
           CASE WHEN len(string_split(latitude_range, '~')) = 2 THEN TRY_CAST(trim(string_split(latitude_range, '~')[1]) AS DOUBLE) END AS la0,
           CASE WHEN len(string_split(latitude_range, '~')) = 2 THEN TRY_CAST(trim(string_split(latitude_range, '~')[2]) AS DOUBLE) END AS la1,
           CASE WHEN len(string_split(longitude_range, '~')) = 2 THEN TRY_CAST(trim(string_split(longitude_range, '~')[1]) AS DOUBLE) END AS lo0,
           CASE WHEN len(string_split(longitude_range, '~')) = 2 THEN TRY_CAST(trim(string_split(longitude_range, '~')[2]) AS DOUBLE) END AS lo1
    FROM forecast_areas
), parsed AS (
    SELECT area_id, district, area_name,
           CASE WHEN la0 IS NOT NULL AND la1 IS NOT NULL THEN la0 END AS lat_lo,
           CASE WHEN la0 IS NOT NULL AND la1 IS NOT NULL THEN la1 END AS lat_hi,
           CASE WHEN lo0 IS NOT NULL AND lo1 IS NOT NULL THEN lo0 END AS lon_lo,
           CASE WHEN lo0 IS NOT NULL AND lo1 IS NOT NULL THEN lo1 END AS lon_hi
    FROM areas
), area_points AS (
    SELECT *, (lat_lo + lat_hi) / 2.0 AS lat_mid, (lon_lo + lon_hi) / 2.0 AS lon_mid FROM parsed
), area_raw AS (
    SELECT *,
           CAST(trunc((lat_mid - 31.1::DOUBLE) / 0.005::DOUBLE) AS INTEGER) AS ci0,
           CAST(trunc((lon_mid - 121.3::DOUBLE) / 0.005::DOUBLE) AS INTEGER) AS cj0,
           CAST(trunc((lat_lo - 31.1::DOUBLE) / 0.005::DOUBLE) AS INTEGER) AS ki0,
           CAST(trunc((lon_lo - 121.3::DOUBLE) / 0.005::DOUBLE) AS INTEGER) AS kj0
    FROM area_points
), area_cells AS (
    SELECT area_id, district, area_name, lat_mid, lon_mid,
           CASE WHEN ci0 BETWEEN 0 AND 57 AND cj0 BETWEEN 0 AND 98 THEN ci0 END AS center_i,
           CASE WHEN ci0 BETWEEN 0 AND 57 AND cj0 BETWEEN 0 AND 98 THEN cj0 END AS center_j,
           CASE WHEN ki0 BETWEEN 0 AND 57 AND kj0 BETWEEN 0 AND 98 THEN ki0 END AS corner_i,
           CASE WHEN ki0 BETWEEN 0 AND 57 AND kj0 BETWEEN 0 AND 98 THEN kj0 END AS corner_j
    FROM area_raw
)
SELECT area_id, lat_mid, lon_mid, center_i, center_j, corner_i, corner_j FROM area_cells
