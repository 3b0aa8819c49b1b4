-- uses: refresh_base_layers, reproject_features
SELECT fid, record_id, polygon_no, ring_no, x AS x1, y AS y1, lead(x) OVER ring AS x2, lead(y) OVER ring AS y2,
    first(y) OVER ring AS y0
FROM refresh_base_layers JOIN reproject_features USING (record_id)
WHERE layer = 'parcels'
WINDOW ring AS (PARTITION BY fid, polygon_no, ring_no ORDER BY vertex_no)
QUALIFY x2 IS NOT NULL
