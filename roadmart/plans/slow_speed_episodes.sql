-- Maximal runs of consecutive readings of a segment with speed below 10.
WITH f AS (
  SELECT segment_id, timestamp, speed < 10 AS slow,
         row_number() OVER (PARTITION BY segment_id ORDER BY timestamp) AS rn
  FROM {{congestion_fact_deduplicated}}
), g AS (
  SELECT *, rn - row_number() OVER (PARTITION BY segment_id, slow ORDER BY timestamp) AS grp FROM f
)
SELECT segment_id, min(timestamp) AS start_ts, max(timestamp) AS end_ts, count(*) AS readings
FROM g WHERE slow GROUP BY segment_id, grp
