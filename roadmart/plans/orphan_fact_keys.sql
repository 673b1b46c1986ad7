-- Fact rows whose dimension key is NULL or missing from its dimension, per key value.
SELECT 'f_violation' AS fact, camera_id AS key_value, count(*) AS "rows" FROM {{violation_fact}}
WHERE camera_id IS NULL OR camera_id NOT IN (SELECT camera_id FROM {{camera_dimension}}) GROUP BY camera_id
UNION ALL
SELECT 'f_congestion', CAST(segment_id AS VARCHAR), count(*) FROM {{congestion_fact_deduplicated}}
WHERE segment_id IS NULL OR segment_id NOT IN (SELECT segment_id FROM {{segment_dimension}}) GROUP BY segment_id
