-- Monthly crashes and injuries against the same month a year earlier.
WITH m AS (
  SELECT CAST(crash_date_key // 100 AS INTEGER) AS month, count(*) AS crashes,
         CAST(coalesce(sum(injuries_total), 0) AS BIGINT) AS injuries
  FROM {{crash_fact}} WHERE crash_date_key IS NOT NULL GROUP BY 1
)
SELECT m.month, m.crashes, m.injuries, p.crashes AS prev_year_crashes,
       CAST(m.crashes - p.crashes AS DOUBLE) / p.crashes AS change
FROM m LEFT JOIN m p ON p.month = m.month - 100
