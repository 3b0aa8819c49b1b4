-- uses: permit_touches, permit_density, parcel_areas, shape_edges
WITH RECURSIVE hits AS (
    SELECT year, permit_number, dwellings, fid
    FROM permit_touches JOIN permit_density USING (year, permit_number)
    WHERE run = 'city' AND table_name = 'parcels'
), built AS (
    FROM parcel_areas SEMI JOIN hits USING (fid)
), neighbours AS MATERIALIZED (
    SELECT a.fid, b.fid AS other
    FROM built a JOIN built b ON a.min_x <= b.max_x AND b.min_x <= a.max_x AND a.min_y <= b.max_y AND b.min_y <= a.max_y
), sides AS (
    SELECT n.fid, other, a.x1 AS x, a.y1 AS y, b.polygon_no, b.x1, b.y1, b.x2, b.y2, a.edge_id,
        (b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1) AS side,
        side * ((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) < 0
            AND ((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
                * ((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) < 0 AS edges_cross
    FROM neighbours n
    JOIN (SELECT row_number() OVER () AS edge_id, * FROM shape_edges) a ON a.table_name = 'parcels' AND a.fid = n.fid
    JOIN shape_edges b ON b.table_name = 'parcels' AND b.fid = other
), contacts AS (
    SELECT fid, other
    FROM sides
    GROUP BY fid, other, edge_id, polygon_no
    HAVING bool_or(edges_cross OR side = 0 AND (x - x1) * (x - x2) <= 0 AND (y - y1) * (y - y2) <= 0)
        OR count(*) FILTER ((y1 > y) <> (y2 > y) AND side * (y2 - y1) > 0) % 2 = 1
), links AS MATERIALIZED (
    SELECT fid, other FROM contacts UNION SELECT other, fid FROM contacts
), reached(origin, fid) AS (
    SELECT fid, fid FROM built UNION SELECT origin, other FROM reached JOIN links USING (fid) WHERE origin < other
), members AS (
    SELECT fid, min(origin) AS tract_id FROM reached GROUP BY fid
), land AS (
    SELECT tract_id, count(*) AS n_parcels, sum(area_sqft) / 43560 AS acres
    FROM members JOIN built USING (fid)
    GROUP BY ALL
), permits AS (
    SELECT tract_id, count(*) AS n_permits, sum(dwellings)::BIGINT AS sum_dwellings
    FROM (SELECT DISTINCT tract_id, year, permit_number, dwellings FROM members JOIN hits USING (fid))
    GROUP BY ALL
)
SELECT *, sum_dwellings / acres AS net_duac FROM land JOIN permits USING (tract_id)
