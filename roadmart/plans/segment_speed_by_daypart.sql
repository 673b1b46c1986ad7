-- Average speed per segment by weekday flag and day/night, over the deduplicated fact.
SELECT f.segment_id, dd.is_week_day, h.day_night, count(*) AS readings, avg(f.speed) AS avg_speed
FROM {{congestion_fact_deduplicated}} f
JOIN {{date_dimension}} dd ON dd.date_key = f.date_key
JOIN {{hour_dimension}} h ON h.hour_key = f.hour_key
GROUP BY ALL
