-- One row per (segment, time) reading, from the first message in topic order.
SELECT record_id, segment_id, timestamp, gmtts_str, speed, date_key, hour_key FROM (
  SELECT *, row_number() OVER (PARTITION BY segment_id, timestamp ORDER BY "partition", "offset") AS rn
  FROM {{_live_rows}} WHERE NOT is_corrupt AND segment_id IS NOT NULL AND timestamp IS NOT NULL) WHERE rn = 1
