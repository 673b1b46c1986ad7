-- Raw street rows whose full name matches the case-sensitive pattern %SHORE%.
SELECT * FROM streets WHERE full_street_name LIKE '%SHORE%'
