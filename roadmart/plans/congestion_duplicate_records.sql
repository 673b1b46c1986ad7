-- Record ids held by two or more congestion rows, with their number of distinct rows.
WITH f AS ({{congestion_fact}}),
a AS (SELECT record_id, count(*) AS "rows" FROM f WHERE record_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2),
d AS (SELECT record_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM f WHERE record_id IS NOT NULL) GROUP BY 1)
SELECT a.record_id, a."rows", d.distinct_rows FROM a JOIN d USING (record_id)
