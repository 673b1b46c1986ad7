-- The congestion fact of the published readings: of several in one minute, the first published,
-- then the earliest, then the slowest.
SELECT record_id, segment_id, timestamp, gmtts_str, speed, CAST(NULL AS INTEGER) AS bus_count,
  CAST(NULL AS INTEGER) AS message_count, CAST(strftime(timestamp, '%Y%m%d') AS INTEGER) AS date_key,
  CAST(hour(timestamp) AS INTEGER) AS hour_key
FROM (
  SELECT *, printf('%04d', segment_id) || '-' || gmtts_str AS record_id,
    row_number() OVER (PARTITION BY segment_id, gmtts_str ORDER BY fp, timestamp, speed NULLS LAST) AS rn
  FROM (
    SELECT fp, TRY_CAST(segmentid AS BIGINT) AS segment_id, CAST(t AS TIMESTAMP) AS timestamp,
      strftime(t + INTERVAL 5 HOUR, '%Y%m%d%H%M') AS gmtts_str, TRY_CAST(traffic AS INTEGER) AS speed
    FROM {{_first_published}})
  WHERE segment_id IS NOT NULL)
WHERE rn = 1
