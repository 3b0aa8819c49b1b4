-- uses: region_members
WITH projects AS (
    SELECT name, sum(dwellings) AS units, row_number() OVER (PARTITION BY name, address, units) = 1 AS is_first
    FROM region_members
    WHERE layer = 'council_dists' AND dwellings >= 3
    GROUP BY year, name, address
)
SELECT name, count(*) AS n_projects, sum(units)::BIGINT AS sum_dwellings,
    count(*) FILTER (is_first) AS n_distinct_projects, sum(units) FILTER (is_first)::BIGINT AS distinct_dwellings
FROM projects
GROUP BY name
