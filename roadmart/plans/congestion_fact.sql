-- Readings with a speed above -1, with record id (time shifted 5 h) and local date and hour keys.
WITH r AS (
  SELECT segment_id, speed, bus_count, message_count,
         try_strptime(time, '%m/%d/%Y %I:%M:%S %p') AS ts
  FROM traffic_hist WHERE speed > -1
)
SELECT
  CASE WHEN segment_id IS NOT NULL AND ts IS NOT NULL
       THEN printf('%04d', segment_id) || '-' || strftime(ts + INTERVAL 5 HOUR, '%Y%m%d%H%M') END AS record_id,
  segment_id,
  CAST(ts AS TIMESTAMP) AS timestamp,
  strftime(ts + INTERVAL 5 HOUR, '%Y%m%d%H%M') AS gmtts_str,
  speed, bus_count, message_count,
  CAST(year(ts) * 10000 + month(ts) * 100 + day(ts) AS INTEGER) AS date_key,
  CAST(hour(ts) AS INTEGER) AS hour_key
FROM r
