-- uses: permit_density, region_members
WITH per_layer AS (
    SELECT year, layer, d.dwellings, count(m.duac) AS n_regions
    FROM (SELECT *, unnest(ARRAY(SELECT DISTINCT layer FROM region_shapes)) AS layer FROM permit_density) d
    LEFT JOIN region_members m USING (year, permit_number, layer)
    GROUP BY year, permit_number, layer, d.dwellings
)
SELECT year, layer, CASE n_regions WHEN 0 THEN 'none' WHEN 1 THEN 'one' ELSE 'several' END AS coverage,
    count(*) AS n_permits, sum(dwellings)::BIGINT AS sum_dwellings
FROM per_layer
GROUP BY ALL
