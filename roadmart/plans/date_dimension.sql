-- One row per day of 2000-2099 with calendar attributes.
SELECT
  CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
  d AS date_alternate_key,
  CAST(year(d) AS INTEGER) AS calendar_year,
  monthname(d) AS calendar_month,
  CAST(month(d) AS INTEGER) AS month_of_year,
  dayname(d) AS calendar_day,
  CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week_sun,
  CAST(isodow(d) AS INTEGER) AS day_of_week_mon,
  CASE WHEN isodow(d) <= 5 THEN 'Y' ELSE 'N' END AS is_week_day,
  CAST(day(d) AS INTEGER) AS day_of_month,
  CASE WHEN d = last_day(d) THEN 'Y' ELSE 'N' END AS is_last_day_of_month,
  CAST(dayofyear(d) AS INTEGER) AS day_of_year,
  CAST(week(d) AS INTEGER) AS week_of_year_iso,
  CAST(quarter(d) AS INTEGER) AS quarter_of_year
FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '2000-01-01', DATE '2100-01-01', INTERVAL 1 DAY))
