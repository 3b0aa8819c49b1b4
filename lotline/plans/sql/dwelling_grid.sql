-- uses: permit_points
SELECT floor(x / 1320)::BIGINT + dx AS cell_x, floor(y / 1320)::BIGINT + dy AS cell_y,
    count(*) FILTER (dx = 0 AND dy = 0) AS n_permits,
    coalesce(sum(p.dwellings) FILTER (dx = 0 AND dy = 0), 0)::BIGINT AS dwellings,
    sum(p.dwellings)::BIGINT AS nearby_dwellings
FROM (SELECT *, unnest([-1, 0, 1]) AS dy FROM (SELECT *, unnest([-1, 0, 1]) AS dx FROM permit_points)) p
GROUP BY cell_x, cell_y
