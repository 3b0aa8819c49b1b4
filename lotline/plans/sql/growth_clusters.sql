-- uses: permit_points
WITH RECURSIVE spots AS (
    SELECT x, y, sum(dwellings) AS dwellings, min(year || '/' || permit_number) AS spot
    FROM permit_points
    WHERE dwellings >= 1
    GROUP BY ALL
), near AS MATERIALIZED (
    SELECT a.spot, b.spot AS other, b.dwellings
    FROM spots a JOIN spots b ON b.x BETWEEN a.x - 150 AND a.x + 150
    WHERE sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) <= 150
), counted AS (
    SELECT spot, sum(dwellings)::BIGINT AS nearby_dwellings FROM near GROUP BY spot
), from_cores AS MATERIALIZED (
    SELECT spot, other FROM near JOIN counted USING (spot) WHERE nearby_dwellings >= 25
), reached(origin, spot) AS (
    SELECT spot, spot FROM from_cores
    UNION
    SELECT origin, other FROM reached JOIN from_cores USING (spot) WHERE origin <= spot
)
SELECT year, permit_number, nearby_dwellings,
    CASE WHEN nearby_dwellings >= 25 THEN 'core' WHEN cluster_id IS NULL THEN 'noise' ELSE 'border' END AS cluster_role,
    cluster_id
FROM permit_points p
JOIN spots USING (x, y)
JOIN counted USING (spot)
LEFT JOIN (SELECT spot, min(origin) AS cluster_id FROM reached GROUP BY spot) USING (spot)
WHERE p.dwellings >= 1
