-- Of each record the copy published first, taken from the first copies of all partitions.
WITH feed_messages AS (SELECT * FROM feed_partitions),
copies AS (
  SELECT l.*, m.timestamp AS published_at, row_number() OVER (PARTITION BY record_id, l."partition" ORDER BY l."offset") AS nth
  FROM {{_live_rows}} AS l JOIN feed_messages AS m ON m."partition" = l."partition" AND m."offset" = l."offset"
  WHERE record_id IS NOT NULL)
SELECT record_id, segment_id, timestamp, gmtts_str, speed, bus_count, message_count, date_key, hour_key
FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY published_at, "partition") AS rn FROM copies WHERE nth = 1)
WHERE rn = 1
