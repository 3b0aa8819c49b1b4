-- uses: permit_register
WITH totals AS (
    SELECT year, jurisdiction, size_class, count(*) AS n_permits, sum(dwellings)::BIGINT AS sum_dwellings
    FROM permit_register
    GROUP BY CUBE (year, jurisdiction, size_class)
    HAVING count(*) > 0
)
SELECT part.*, part.sum_dwellings / nullif(whole.sum_dwellings, 0) AS dwelling_share
FROM totals part
JOIN totals whole ON whole.size_class IS NULL
    AND whole.year IS NOT DISTINCT FROM part.year AND whole.jurisdiction IS NOT DISTINCT FROM part.jurisdiction
