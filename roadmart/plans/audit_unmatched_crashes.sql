-- Crashes of the crash fact without a street, with their smallest raw street name.
SELECT f.crash_record_id, n.street_name FROM {{crash_fact}} f
LEFT JOIN (SELECT crash_record_id, min(street_name) AS street_name FROM crashes GROUP BY 1) n USING (crash_record_id)
WHERE f.street_key IS NULL
