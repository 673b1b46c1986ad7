-- First and last reporting day per camera, days reported and calendar days missing between.
SELECT camera_id, min(k) AS first_date_key, max(k) AS last_date_key, count(DISTINCT k) AS days_reported,
       CAST(date_diff('day', strptime(CAST(min(k) AS VARCHAR), '%Y%m%d'), strptime(CAST(max(k) AS VARCHAR), '%Y%m%d'))
            + 1 - count(DISTINCT k) AS BIGINT) AS missing_days
FROM (SELECT camera_id, violation_date_key AS k FROM {{violation_fact}}
      WHERE camera_id IS NOT NULL AND violation_date_key IS NOT NULL)
GROUP BY camera_id
