-- Street dimension: every street row numbered in raw (untrimmed) order, parts trimmed,
-- a blank suffix defaulted to ST and the full name rebuilt.
SELECT
  CAST(row_number() OVER (ORDER BY street ASC NULLS FIRST, suffix ASC NULLS FIRST, direction ASC NULLS FIRST,
       suffix_direction ASC NULLS FIRST, min_address ASC NULLS FIRST, max_address ASC NULLS FIRST) AS INTEGER) AS street_key,
  trim(direction) AS direction,
  trim(street) AS street,
  CASE WHEN trim(suffix) = '' THEN 'ST' ELSE trim(suffix) END AS suffix,
  trim(suffix_direction) AS suffix_direction,
  trim(concat_ws(' ', trim(direction), trim(street), CASE WHEN trim(suffix) = '' THEN 'ST' ELSE trim(suffix) END,
       trim(suffix_direction))) AS full_street_name,
  min_address,
  max_address
FROM streets
