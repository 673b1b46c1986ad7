-- Cameras matched to two or more streets by prefix, one row per candidate.
WITH m AS ({{camera_street_prefix_matches}}),
p AS (SELECT camera_id, street_key, min(street_name) AS street_name FROM m WHERE street_key IS NOT NULL GROUP BY ALL),
c AS (SELECT camera_id, count(DISTINCT street_key) AS matches FROM p GROUP BY 1 HAVING count(DISTINCT street_key) >= 2)
SELECT p.camera_id, p.street_name, p.street_key, c.matches FROM p JOIN c USING (camera_id)
