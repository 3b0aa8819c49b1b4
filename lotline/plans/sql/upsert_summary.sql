-- uses: register_summary
SELECT * FROM register_summary
UNION ALL
SELECT year, CASE min(jurisdiction) WHEN 'city' THEN 'county' ELSE 'city' END, 0, 0, 0, 0, 0, 0, 0
FROM register_summary
GROUP BY year
HAVING count(*) = 1
