-- uses: address_points, address_parcel_join, parcel_areas, shape_edges
WITH strays AS (
    SELECT addr_fid, x, y FROM address_points JOIN address_parcel_join ON addr_fid = fid WHERE parcel_fid IS NULL
), nearby AS MATERIALIZED (
    SELECT addr_fid, x, y, fid, parcelid
    FROM strays JOIN parcel_areas ON x BETWEEN min_x - 100 AND max_x + 100 AND y BETWEEN min_y - 100 AND max_y + 100
), distances AS (
    SELECT addr_fid, fid AS parcel_fid, parcelid,
        min(CASE
            WHEN (x - x1) * (x2 - x1) + (y - y1) * (y2 - y1) <= 0 THEN sqrt((x - x1) ^ 2 + (y - y1) ^ 2)
            WHEN (x - x2) * (x1 - x2) + (y - y2) * (y1 - y2) <= 0 THEN sqrt((x - x2) ^ 2 + (y - y2) ^ 2)
            ELSE abs((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)) / sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2)
        END) AS distance_ft
    FROM nearby JOIN shape_edges USING (fid)
    WHERE table_name = 'parcels'
    GROUP BY ALL
), tied AS (
    FROM distances
    WHERE distance_ft <= 100
    QUALIFY distance_ft <= min(distance_ft) OVER (PARTITION BY addr_fid) + 0.000001
)
SELECT addr_fid, parcel_fid, parcelid, distance_ft
FROM strays LEFT JOIN (SELECT DISTINCT ON (addr_fid) * FROM tied ORDER BY parcel_fid) USING (addr_fid)
