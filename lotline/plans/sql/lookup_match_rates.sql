-- uses: locate_permits, apply_overrides
SELECT year, coalesce(notes, 'unlocated') AS lookup,
    count(*) FILTER (stage = 1) AS rows_before, count(*) FILTER (stage = 2) AS rows_after,
    rows_before / sum(rows_before) OVER (PARTITION BY year) AS share_before,
    rows_after / nullif(sum(rows_after) OVER (PARTITION BY year), 0) AS share_after
FROM (SELECT 1 AS stage, year, notes FROM locate_permits UNION ALL SELECT 2, year, notes FROM apply_overrides)
GROUP BY year, notes
