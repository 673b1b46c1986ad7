-- City-wide readings, distinct segments and mean speed per hour of day.
SELECT hour_key, count(*) AS readings, count(DISTINCT segment_id) AS segments, avg(speed) AS avg_speed
FROM {{congestion_fact_deduplicated}} WHERE hour_key IS NOT NULL GROUP BY hour_key
