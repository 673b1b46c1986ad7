-- The loaded congestion fact: one row per record id, from the first message in topic order.
SELECT record_id, segment_id, timestamp, gmtts_str, speed, bus_count, message_count, date_key, hour_key FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY "partition", "offset") AS rn
  FROM {{_live_rows}} WHERE record_id IS NOT NULL) WHERE rn = 1
