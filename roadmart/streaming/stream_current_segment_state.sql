-- Each segment's latest reading (greatest time, then topic position) and its message count.
SELECT segment_id, timestamp, speed, messages FROM (
  SELECT segment_id, timestamp, speed, count(*) OVER (PARTITION BY segment_id) AS messages,
         row_number() OVER (PARTITION BY segment_id ORDER BY timestamp DESC, "partition" DESC, "offset" DESC) AS rn
  FROM {{_live_rows}} WHERE NOT is_corrupt AND segment_id IS NOT NULL AND timestamp IS NOT NULL) WHERE rn = 1
