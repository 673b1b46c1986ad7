-- Raw address spellings of cameras recorded with two or more, with row counts.
WITH r AS (SELECT camera_id, address FROM redlight_cam UNION ALL SELECT camera_id, address FROM speed_cam),
p AS (SELECT camera_id, address, count(*) AS "rows" FROM r WHERE camera_id IS NOT NULL AND address IS NOT NULL GROUP BY ALL)
SELECT * FROM p WHERE camera_id IN (SELECT camera_id FROM p GROUP BY 1 HAVING count(*) >= 2)
