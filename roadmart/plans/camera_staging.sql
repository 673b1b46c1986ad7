-- Distinct camera tuples of both feeds with standardised, split addresses.
WITH merged AS (
  SELECT camera_id, 'redlight' AS type, intersection AS red_light_intersection, upper(address) AS address,
         latitude, longitude
  FROM redlight_cam WHERE camera_id IS NOT NULL
  UNION
  SELECT camera_id, 'speed', CAST(NULL AS VARCHAR), upper(address), latitude, longitude
  FROM speed_cam WHERE camera_id IS NOT NULL
), std AS (
  SELECT DISTINCT upper(raw_address) AS upper_address, address FROM {{address_standardize}}
), staged AS (
  SELECT m.camera_id, m.type, m.red_light_intersection, s.address, m.latitude, m.longitude
  FROM merged m LEFT JOIN std s ON s.upper_address = m.address
)
SELECT camera_id, type, red_light_intersection, address,
  string_split(address, ' ') AS addr_toks,
  CASE WHEN regexp_full_match(string_split(address, ' ')[1], '[+-]?[0-9]+')
       THEN TRY_CAST(string_split(address, ' ')[1] AS INTEGER) END AS addr_no,
  CASE WHEN address IS NULL THEN NULL
       WHEN strpos(address, ' ') > 0 THEN substr(address, strpos(address, ' ') + 1)
       ELSE '' END AS street_name,
  latitude, longitude
FROM staged
