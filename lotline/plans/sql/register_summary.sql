-- uses: permit_register
SELECT year, jurisdiction, count(*) AS tot_permits, sum(dwellings)::BIGINT AS tot_dwellings,
    sum(dwellings) FILTER (size_class = 'single')::BIGINT AS sd,
    sum(dwellings) FILTER (size_class = 'duplex')::BIGINT AS dup_units,
    count(*) FILTER (size_class = 'duplex') AS dup_permits,
    sum(dwellings) FILTER (size_class = 'multi')::BIGINT AS md_units,
    count(*) FILTER (size_class = 'multi') AS md_permits
FROM permit_register
GROUP BY ALL
