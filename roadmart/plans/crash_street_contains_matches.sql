-- Every street whose full name contains each distinct upper-cased crash street name (NULL key when none).
WITH n AS (SELECT DISTINCT street_name FROM crashes WHERE street_name IS NOT NULL), d AS ({{street_dimension}})
SELECT n.street_name, d.street_key
FROM n LEFT JOIN d ON upper(n.street_name) <> '' AND contains(d.full_street_name, upper(n.street_name))
