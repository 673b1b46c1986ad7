-- Crashes matched to two or more streets by substring, one row per candidate.
WITH m AS ({{crash_street_contains_matches}}),
p AS (
  SELECT DISTINCT c.crash_record_id, m.street_key FROM crashes c JOIN m ON m.street_name = c.street_name
  WHERE m.street_key IS NOT NULL
),
k AS (SELECT crash_record_id, count(DISTINCT street_key) AS matches FROM p GROUP BY 1 HAVING count(*) >= 2)
SELECT p.crash_record_id, p.street_key, k.matches FROM p JOIN k USING (crash_record_id)
