-- Crashes, injured crashes, injuries and fatalities per street key (NULL included).
SELECT street_key, count(*) AS crashes, count(*) FILTER (WHERE injuries_total > 0) AS injured_crashes,
       CAST(coalesce(sum(injuries_total), 0) AS BIGINT) AS injuries,
       CAST(coalesce(sum(injuries_fatal), 0) AS BIGINT) AS fatalities
FROM {{crash_fact}} GROUP BY street_key
