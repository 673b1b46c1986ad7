-- Road segments joined to streets on heading and street; each segment keeps the match
-- with the lowest suffix (NULL first), then key, then its other columns.
WITH t AS (
  SELECT DISTINCT segment_id, upper(street_heading) AS street_heading, upper(street) AS street, direction,
    upper(from_street) AS from_street, upper(to_street) AS to_street, length,
    start_latitude, start_longitude, end_latitude, end_longitude
  FROM traffic_hist
), d AS ({{street_dimension}}),
p AS (
  SELECT t.*, d.street_key, d.full_street_name AS street_name, d.suffix
  FROM t JOIN d ON d.direction = t.street_heading AND d.street = t.street
)
SELECT segment_id, street_key, street_heading, street, street_name, direction, from_street, to_street, length,
       start_latitude, start_longitude, end_latitude, end_longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY segment_id ORDER BY suffix ASC NULLS FIRST, street_key ASC NULLS LAST,
    street_heading ASC NULLS LAST, street ASC NULLS LAST, street_name ASC NULLS LAST, direction ASC NULLS LAST,
    from_street ASC NULLS LAST, to_street ASC NULLS LAST, length ASC NULLS LAST, start_latitude ASC NULLS LAST,
    start_longitude ASC NULLS LAST, end_latitude ASC NULLS LAST, end_longitude ASC NULLS LAST) AS rn
  FROM p) WHERE rn = 1
