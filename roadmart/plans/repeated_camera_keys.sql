-- Camera ids with two or more staged rows.
SELECT camera_id, count(*) AS "rows" FROM {{camera_staging}} GROUP BY 1 HAVING count(*) >= 2
