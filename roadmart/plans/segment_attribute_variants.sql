-- Street texts of segments whose readings disagree, with reading counts.
WITH p AS (SELECT segment_id, street, count(*) AS readings FROM traffic_hist WHERE street IS NOT NULL GROUP BY ALL)
SELECT * FROM p WHERE segment_id IN (SELECT segment_id FROM p GROUP BY 1 HAVING count(*) >= 2)
