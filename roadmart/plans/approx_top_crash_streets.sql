-- The twenty street names with the most distinct crashes (exact counts), ties by name.
WITH p AS (
  SELECT DISTINCT crash_record_id, upper(trim(street_name)) AS n FROM crashes
  WHERE street_name IS NOT NULL AND upper(trim(street_name)) <> ''
), c AS (SELECT n AS street_name, CAST(count(*) AS DOUBLE) AS crashes_approx FROM p GROUP BY n)
SELECT CAST(row_number() OVER (ORDER BY crashes_approx DESC, street_name ASC) AS INTEGER) AS rank,
       street_name, crashes_approx
FROM c ORDER BY crashes_approx DESC, street_name ASC LIMIT 20
