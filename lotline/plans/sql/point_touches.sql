-- uses: address_points, parcel_interior_points, shape_measures, shape_edges
-- Which usable shapes each address point and each parcel's interior point touches.
WITH candidates AS MATERIALIZED (
    SELECT x, y, table_name, fid
    FROM (SELECT x, y FROM address_points UNION SELECT x, y FROM parcel_interior_points)
    JOIN (FROM shape_measures WHERE fault IS NULL AND table_name <> 'source_features')
        ON x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y
)
SELECT DISTINCT x, y, table_name, fid
FROM candidates JOIN shape_edges USING (table_name, fid)
WHERE y BETWEEN least(y1, y2) AND greatest(y1, y2)
GROUP BY x, y, table_name, fid, polygon_no
HAVING bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1) AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
    OR count(*) FILTER ((y1 > y) <> (y2 > y) AND x - x1 > (y - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1
