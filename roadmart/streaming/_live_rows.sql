-- Every message as congestion columns, with its position, text and corrupt flag.
WITH d AS ({{feed_json_decode}}),
m AS (SELECT "partition", "offset", try(decode(value)) AS value FROM feed_messages),
r AS (
  SELECT d.*, m.value,
    CASE WHEN regexp_full_match(segmentid, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(segmentid) AS BIGINT) END AS sid,
    try_strptime(_last_updt, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) AS ts,
    CASE WHEN regexp_full_match(_traffic, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(_traffic) AS INTEGER) END AS spd
  FROM d JOIN m USING ("partition", "offset")
)
SELECT "partition", "offset", value, is_corrupt,
  CASE WHEN sid IS NOT NULL AND ts IS NOT NULL
       THEN printf('%04d', sid) || '-' || strftime(ts + INTERVAL 5 HOUR, '%Y%m%d%H%M') END AS record_id,
  sid AS segment_id,
  CAST(ts AS TIMESTAMP) AS timestamp,
  strftime(ts + INTERVAL 5 HOUR, '%Y%m%d%H%M') AS gmtts_str,
  spd AS speed,
  CAST(NULL AS INTEGER) AS bus_count,
  CAST(NULL AS INTEGER) AS message_count,
  CAST(year(ts) * 10000 + month(ts) * 100 + day(ts) AS INTEGER) AS date_key,
  CAST(hour(ts) AS INTEGER) AS hour_key
FROM r
