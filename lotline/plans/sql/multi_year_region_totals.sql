-- uses: region_summary
SELECT layer, name, size_class, count(*) AS n_years, min(year) AS first_year, max(year) AS last_year,
    sum(s.sum_dwellings)::BIGINT AS sum_dwellings, sum(DISTINCT s.sum_dwellings)::BIGINT AS distinct_dwellings
FROM region_summary s
GROUP BY ALL
