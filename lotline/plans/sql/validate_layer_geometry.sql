-- uses: shape_edges, shape_measures
SELECT table_name, fid, fault, fault = 'self_crossing' AS usable
FROM (
    SELECT table_name, fid, fault FROM shape_measures WHERE fault IS NOT NULL
    UNION
    SELECT 'addrs', fid, CASE WHEN geometry IS NULL THEN 'missing' ELSE 'bad_coordinate' END
    FROM addrs WHERE (isfinite(geometry.x) AND isfinite(geometry.y)) IS NOT TRUE
    UNION
    SELECT table_name, fid, 'self_crossing'
    FROM shape_measures
    JOIN shape_edges a USING (table_name, fid)
    JOIN shape_edges b USING (table_name, fid, polygon_no, ring_no)
    WHERE fault IS NULL
        AND ((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
            * ((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) < 0
        AND ((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
            * ((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) < 0
)
WHERE table_name <> 'source_features'
