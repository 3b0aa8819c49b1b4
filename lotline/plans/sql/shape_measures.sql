-- uses: shape_rings, shape_edges
-- The first fault, if any, the area and the bounds of every shape.
WITH ring_areas AS (
    SELECT table_name, fid, polygon_no, ring_no, abs(sum(twice_area)) / 2 AS area,
        min(x1) AS min_x, min(y1) AS min_y, max(x1) AS max_x, max(y1) AS max_y
    FROM shape_edges
    GROUP BY ALL
), rings AS (
    SELECT *, CASE WHEN ring_no = 1 THEN area ELSE -area END AS signed_area,
        sum(signed_area) OVER (PARTITION BY table_name, fid, polygon_no) AS polygon_area
    FROM shape_rings LEFT JOIN ring_areas USING (table_name, fid, polygon_no, ring_no)
)
SELECT table_name, fid,
    CASE
        WHEN bool_or(is_missing) THEN 'missing'
        WHEN bool_or(coalesce(len(ring), 0) = 0) THEN 'empty'
        WHEN bool_or(len([v FOR v IN ring IF isfinite(v.x) AND isfinite(v.y)]) < len(ring)) THEN 'bad_coordinate'
        WHEN bool_or(len(ring) < 4) THEN 'short_ring'
        WHEN bool_or(ring[1] <> ring[-1]) THEN 'open_ring'
        WHEN bool_or(polygon_area <= 0) THEN 'no_area'
    END AS fault,
    sum(signed_area) AS area, min(min_x) AS min_x, min(min_y) AS min_y, max(max_x) AS max_x, max(max_y) AS max_y
FROM rings
GROUP BY table_name, fid
