-- Readings whose speed fell to half or less of the segment's previous reading (previous >= 10).
SELECT segment_id, timestamp, prev_timestamp, prev_speed, speed FROM (
  SELECT segment_id, timestamp, speed, lag(timestamp) OVER w AS prev_timestamp, lag(speed) OVER w AS prev_speed
  FROM {{congestion_fact_deduplicated}}
  WINDOW w AS (PARTITION BY segment_id ORDER BY timestamp))
WHERE prev_speed >= 10 AND speed * 2 <= prev_speed
