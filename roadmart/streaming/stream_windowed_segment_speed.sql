-- Ten-minute windows per segment over distinct readings: readings, valid readings, mean valid speed.
SELECT segment_id, time_bucket(INTERVAL 10 MINUTE, timestamp) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, timestamp) + INTERVAL 10 MINUTE AS window_end,
       count(*) AS readings, count(*) FILTER (WHERE speed >= 0) AS valid,
       avg(speed) FILTER (WHERE speed >= 0) AS avg_speed
FROM {{stream_feed_dedup}} GROUP BY ALL
