-- One row per camera; its street is the lowest-keyed street whose full name starts with
-- the staged street part, and ties go to type, intersection, address and coordinates.
WITH s AS ({{camera_staging}}), d AS ({{street_dimension}}),
m AS (
  SELECT s.camera_id, s.type, s.red_light_intersection, s.address, s.latitude, s.longitude,
         min(d.street_key) AS street_key
  FROM s LEFT JOIN d ON s.street_name <> '' AND starts_with(d.full_street_name, s.street_name)
  GROUP BY ALL
)
SELECT camera_id, type, red_light_intersection, address, street_key, latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY camera_id ORDER BY street_key ASC NULLS LAST, type ASC NULLS LAST,
    red_light_intersection ASC NULLS LAST, address ASC NULLS LAST, latitude ASC NULLS LAST,
    longitude ASC NULLS LAST) AS rn
  FROM m) WHERE rn = 1
