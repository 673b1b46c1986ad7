-- Share of crashes with injuries per weather and lighting condition.
SELECT weather_condition, lighting_condition, count(*) AS crashes,
       count(*) FILTER (WHERE injuries_total > 0) AS injured,
       CAST(count(*) FILTER (WHERE injuries_total > 0) AS DOUBLE) / count(*) AS injury_rate
FROM {{crash_fact}} GROUP BY ALL
