-- Violations and distinct cameras per resolved street of the camera dimension.
SELECT c.street_key, s.full_street_name, CAST(sum(v.violations) AS BIGINT) AS violations,
       count(DISTINCT v.camera_id) AS cameras
FROM {{violation_fact}} v
JOIN {{camera_dimension}} c ON c.camera_id = v.camera_id
LEFT JOIN {{street_dimension}} s ON s.street_key = c.street_key
GROUP BY ALL
