-- uses: residential_lines, clean_city_permits
WITH early_rows AS (
    SELECT year, first(dwellings ORDER BY address, dwellings) AS dwellings
    FROM residential_lines
    WHERE received_at < '2018-01-01'
    GROUP BY year, permit_number, geocode
)
SELECT year,
    EXISTS (FROM city_lines l WHERE received_at >= '2018-01-01' AND year(l.permit_issued_date) = c.year) AS republished,
    (SELECT count(*) FROM early_rows e WHERE e.year = c.year) AS rows_before,
    (SELECT coalesce(sum(e.dwellings), 0)::BIGINT FROM early_rows e WHERE e.year = c.year) AS dwellings_before,
    count(*) AS rows_after, sum(dwellings)::BIGINT AS dwellings_after
FROM clean_city_permits c
GROUP BY year
