-- uses: region_summary
WITH frame AS (
    SELECT DISTINCT layer, name, unnest((SELECT generate_series(min(year), max(year)) FROM region_summary))::INT AS year
    FROM region_summary
), totals AS (
    SELECT f.*, coalesce(sum(sum_dwellings), 0)::BIGINT AS dwellings
    FROM frame f
    LEFT JOIN region_summary s ON s.layer = f.layer AND s.name IS NOT DISTINCT FROM f.name AND s.year = f.year
    GROUP BY ALL
)
SELECT *, dwellings - lag(dwellings) OVER in_time AS year_change,
    sum(dwellings) OVER in_time::BIGINT AS running_dwellings,
    rank() OVER (PARTITION BY layer, year ORDER BY dwellings DESC)::INT AS layer_rank
FROM totals
WINDOW in_time AS (PARTITION BY layer, name ORDER BY year)
