-- uses: locate_permits, permit_touches
SELECT year, permit_number, min(name) AS condo_project, count(DISTINCT name) AS n_projects
FROM locate_permits
LEFT JOIN (
    FROM permit_touches JOIN condos USING (fid) WHERE run = 'city' AND table_name = 'condos'
) USING (year, permit_number)
GROUP BY ALL
