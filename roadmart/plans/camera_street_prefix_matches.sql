-- Every street whose full name starts with each staged camera's street part (NULL key when none).
WITH s AS (SELECT DISTINCT camera_id, street_name FROM {{camera_staging}}), d AS ({{street_dimension}})
SELECT DISTINCT s.camera_id, s.street_name, d.street_key
FROM s LEFT JOIN d ON s.street_name <> '' AND starts_with(d.full_street_name, s.street_name)
