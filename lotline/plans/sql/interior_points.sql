-- uses: shape_edges, shape_measures, delivered_parcel_edges
-- A point inside each usable parcel of the stored and of the delivered layer.
WITH edges AS (
    SELECT 'stored' AS edition, fid, polygon_no, x1, y1, x2, y2
    FROM shape_edges JOIN shape_measures USING (table_name, fid)
    WHERE table_name = 'parcels' AND fault IS NULL
    UNION ALL
    SELECT 'delivered', fid, polygon_no, x1, y1, x2, y2 FROM delivered_parcel_edges
), scans AS (
    SELECT edition, fid, polygon_no, (max(y1) FILTER (y1 <= middle) + min(y1) FILTER (y1 > middle)) / 2 AS y
    FROM (
        SELECT *, (min(y1) OVER polygon + max(y1) OVER polygon) / 2 AS middle
        FROM edges
        WINDOW polygon AS (PARTITION BY edition, fid, polygon_no)
    )
    GROUP BY ALL
), spans AS (
    SELECT edition, fid, polygon_no, y, x1 + (y - y1) * (x2 - x1) / (y2 - y1) AS west, lead(west) OVER eastward AS east
    FROM edges JOIN scans USING (edition, fid, polygon_no)
    WHERE (y1 > y) <> (y2 > y)
    WINDOW eastward AS (PARTITION BY edition, fid, polygon_no ORDER BY west)
    QUALIFY row_number() OVER eastward % 2 = 1
)
SELECT edition, fid, (west + east) / 2 AS x, y
FROM spans
QUALIFY row_number() OVER (PARTITION BY edition, fid ORDER BY east - west DESC, polygon_no, west) = 1
