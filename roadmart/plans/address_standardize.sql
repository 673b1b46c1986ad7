-- Each distinct raw camera address, upper-cased, corrected, then abbreviated.
WITH raw AS (
  SELECT DISTINCT address AS raw_address, upper(address) AS a FROM (
    SELECT address FROM redlight_cam UNION ALL SELECT address FROM speed_cam) WHERE address IS NOT NULL
), pass1 AS (
  SELECT raw_address, CASE
    WHEN ends_with(a, 'PULASKI AVENUE') THEN regexp_replace(a, 'PULASKI AVENUE$', 'PULASKI RD')
    WHEN ends_with(a, 'PULASKI') THEN regexp_replace(a, 'PULASKI$', 'PULASKI RD')
    WHEN contains(a, 'LAKESHORE') THEN replace(a, 'LAKESHORE', 'LAKE SHORE')
    WHEN ends_with(a, 'MARTIN LUTHER KING') AND NOT ends_with(a, 'DR MARTIN LUTHER KING')
      THEN regexp_replace(a, 'MARTIN LUTHER KING$', 'DR MARTIN LUTHER KING')
    WHEN ends_with(a, 'DR MARTIN L KING') THEN regexp_replace(a, 'DR MARTIN L KING$', 'DR MARTIN LUTHER KING')
    WHEN ends_with(a, 'MARTIN L KING') THEN regexp_replace(a, 'MARTIN L KING$', 'DR MARTIN LUTHER KING')
    WHEN ends_with(a, 'UPPER WACKER DR') THEN regexp_replace(a, 'UPPER WACKER DR$', 'WACKER DR')
    WHEN contains(a, 'LASALLE') THEN replace(a, 'LASALLE', 'LA SALLE')
    ELSE a END AS a
  FROM raw
)
SELECT raw_address, CASE
    WHEN ends_with(a, 'STREET') THEN regexp_replace(a, 'STREET$', 'ST')
    WHEN ends_with(a, 'STREE') THEN regexp_replace(a, 'STREE$', 'ST')
    WHEN ends_with(a, 'AVENUE') THEN regexp_replace(a, 'AVENUE$', 'AVE')
    WHEN ends_with(a, 'AVENU') THEN regexp_replace(a, 'AVENU$', 'AVE')
    WHEN ends_with(a, 'AVEN') THEN regexp_replace(a, 'AVEN$', 'AVE')
    WHEN ends_with(a, 'PARKWAY') THEN regexp_replace(a, 'PARKWAY$', 'PKWY')
    WHEN ends_with(a, 'PARKWA') THEN regexp_replace(a, 'PARKWA$', 'PKWY')
    WHEN ends_with(a, 'ROAD') THEN regexp_replace(a, 'ROAD$', 'RD')
    WHEN ends_with(a, 'ROA') THEN regexp_replace(a, 'ROA$', 'RD')
    WHEN ends_with(a, 'BOULEVARD') THEN regexp_replace(a, 'BOULEVARD$', 'BLVD')
    WHEN ends_with(a, 'BOUL') THEN regexp_replace(a, 'BOUL$', 'BLVD')
    WHEN ends_with(a, 'BOULEV') THEN regexp_replace(a, 'BOULEV$', 'BLVD')
    WHEN ends_with(a, 'DRIVE') THEN regexp_replace(a, 'DRIVE$', 'DR')
    WHEN ends_with(a, 'DRIV') THEN regexp_replace(a, 'DRIV$', 'DR')
    WHEN ends_with(a, 'PK') THEN regexp_replace(a, 'PK$', 'PARK')
    ELSE a END AS address
FROM pass1
