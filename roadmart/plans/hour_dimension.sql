-- The 24 hours with 12-hour clock, AM/PM and day (06-17) or night.
SELECT CAST(h AS INTEGER) AS hour_key,
  CAST(CASE WHEN h = 0 THEN 12 WHEN h <= 12 THEN h ELSE h - 12 END AS INTEGER) AS meridiem_hour,
  CASE WHEN h < 12 THEN 'AM' ELSE 'PM' END AS meridiem_suffix,
  CASE WHEN h BETWEEN 6 AND 17 THEN 'day' ELSE 'night' END AS day_night
FROM (SELECT range AS h FROM range(24))
