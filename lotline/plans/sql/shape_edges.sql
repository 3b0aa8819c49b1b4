-- uses: shape_rings
SELECT table_name, fid, polygon_no, ring_no, tail.x AS x1, tail.y AS y1, head.x AS x2, head.y AS y2,
    (tail.x - origin.x) * (head.y - origin.y) - (head.x - origin.x) * (tail.y - origin.y) AS twice_area
FROM (
    SELECT * EXCLUDE (ring), ring[1] AS origin, unnest(ring[:-2]) AS tail, unnest(ring[2:]) AS head FROM shape_rings
)
