-- Direction and name pairs of the street dimension with two or more distinct suffixes.
SELECT direction, street, count(DISTINCT suffix) AS suffixes, count(*) AS streets, min(suffix) AS first_suffix
FROM {{street_dimension}} GROUP BY direction, street HAVING count(DISTINCT suffix) >= 2
