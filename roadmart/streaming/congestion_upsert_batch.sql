-- The deduplicated batch fact plus the live rows whose record id it does not hold yet.
WITH t AS ({{congestion_fact_deduplicated}}), i AS ({{stream_congestion_load}})
SELECT * FROM t
UNION ALL
SELECT * FROM i WHERE record_id NOT IN (SELECT record_id FROM t)
