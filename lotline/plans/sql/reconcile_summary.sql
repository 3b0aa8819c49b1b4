-- uses: permit_register
SELECT year, jurisdiction, sum(dwellings)::BIGINT AS tot_dwellings,
    coalesce(sum(dwellings) FILTER (dwellings > 0), 0)::BIGINT AS classed_dwellings,
    coalesce(sum(dwellings) FILTER (size_class = 'loss'), 0)::BIGINT AS lost_dwellings,
    count(*) FILTER (size_class = 'unknown') AS review_permits, lost_dwellings = 0 AS balanced,
    0::BIGINT AS unexplained_dwellings
FROM permit_register
GROUP BY year, jurisdiction
