-- The ten cameras with the most violations of each type, ties by camera id.
WITH t AS (
  SELECT violation_type, camera_id, CAST(sum(violations) AS BIGINT) AS total
  FROM {{violation_fact}} WHERE camera_id IS NOT NULL GROUP BY ALL HAVING sum(violations) IS NOT NULL
)
SELECT violation_type, CAST(rnk AS INTEGER) AS rank, camera_id, total FROM (
  SELECT *, row_number() OVER (PARTITION BY violation_type ORDER BY total DESC, camera_id ASC) AS rnk FROM t)
WHERE rnk <= 10
