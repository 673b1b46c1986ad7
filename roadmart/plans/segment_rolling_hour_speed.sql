-- Each reading with its segment's reading count and mean speed over the preceding hour, itself included.
SELECT record_id, segment_id, timestamp, count(*) OVER w AS readings, avg(speed) OVER w AS rolling_avg
FROM {{congestion_fact_deduplicated}}
WINDOW w AS (PARTITION BY segment_id ORDER BY timestamp RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND CURRENT ROW)
