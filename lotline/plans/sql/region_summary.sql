-- uses: region_members
SELECT year, layer, name, CASE dwellings WHEN 1 THEN 'single' WHEN 2 THEN 'duplex' ELSE 'multi' END AS size_class,
    count(*) AS n_permits, sum(dwellings)::BIGINT AS sum_dwellings
FROM region_members
WHERE dwellings >= 1
GROUP BY ALL
