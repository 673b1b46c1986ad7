-- Crash counts by weekday (Sunday = 1) and hour.
SELECT d.day_of_week_sun, f.crash_hour_key, count(*) AS crashes
FROM {{crash_fact}} f JOIN {{date_dimension}} d ON d.date_key = f.crash_date_key
WHERE f.crash_hour_key IS NOT NULL GROUP BY ALL
