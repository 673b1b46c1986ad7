-- Camera rows whose day text is NULL or not a valid MM/dd/yyyy date.
SELECT 'redlight' AS violation_type, camera_id, violation_date_mmddyyyy, violations FROM redlight_cam
WHERE try_strptime(violation_date_mmddyyyy, '%m/%d/%Y') IS NULL
UNION ALL
SELECT 'speed', camera_id, violation_date_mmddyyyy, violations FROM speed_cam
WHERE try_strptime(violation_date_mmddyyyy, '%m/%d/%Y') IS NULL
