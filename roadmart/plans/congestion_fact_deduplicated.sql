-- One congestion row per record id: earliest time, then lowest speed, counts and segment.
SELECT record_id, segment_id, timestamp, gmtts_str, speed, bus_count, message_count, date_key, hour_key FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY timestamp ASC NULLS LAST, speed ASC NULLS LAST,
    bus_count ASC NULLS LAST, message_count ASC NULLS LAST, segment_id ASC NULLS LAST) AS rn
  FROM {{congestion_fact}} WHERE record_id IS NOT NULL) WHERE rn = 1
