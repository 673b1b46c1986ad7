-- Readings and distinct segments per day of the deduplicated congestion fact.
SELECT date_key, count(*) AS readings, CAST(count(DISTINCT segment_id) AS DOUBLE) AS segments_approx
FROM {{congestion_fact_deduplicated}} WHERE date_key IS NOT NULL GROUP BY date_key
