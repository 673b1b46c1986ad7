-- Rows, NULL keys and duplicated keys of each keyed mart table (congestion before deduplication).
WITH s AS ({{street_dimension}}), c AS ({{camera_dimension}}), g AS ({{segment_dimension}}),
d AS ({{date_dimension}}), h AS ({{hour_dimension}}), f AS ({{congestion_fact}}), x AS ({{crash_fact}})
SELECT 'd_street' AS table_name, (SELECT count(*) FROM s) AS "rows",
  (SELECT count(*) FROM s WHERE street_key IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT street_key FROM s WHERE street_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS duplicate_keys
UNION ALL SELECT 'd_camera', (SELECT count(*) FROM c), (SELECT count(*) FROM c WHERE camera_id IS NULL),
  (SELECT count(*) FROM (SELECT camera_id FROM c WHERE camera_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'd_segment', (SELECT count(*) FROM g), (SELECT count(*) FROM g WHERE segment_id IS NULL),
  (SELECT count(*) FROM (SELECT segment_id FROM g WHERE segment_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'd_date', (SELECT count(*) FROM d), (SELECT count(*) FROM d WHERE date_key IS NULL),
  (SELECT count(*) FROM (SELECT date_key FROM d WHERE date_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'd_hour', (SELECT count(*) FROM h), (SELECT count(*) FROM h WHERE hour_key IS NULL),
  (SELECT count(*) FROM (SELECT hour_key FROM h WHERE hour_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'f_congestion', (SELECT count(*) FROM f), (SELECT count(*) FROM f WHERE record_id IS NULL),
  (SELECT count(*) FROM (SELECT record_id FROM f WHERE record_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'f_crash', (SELECT count(*) FROM x), (SELECT count(*) FROM x WHERE crash_record_id IS NULL),
  (SELECT count(*) FROM (SELECT crash_record_id FROM x WHERE crash_record_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
