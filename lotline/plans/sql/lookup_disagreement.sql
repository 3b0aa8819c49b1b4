-- uses: locate_permits, address_points, point_touches
SELECT year, permit_number, geocode, match_fid AS parcel_fid, a.fid AS addr_fid,
    sqrt((r.x - a.x) ^ 2 + (r.y - a.y) ^ 2) AS distance_ft
FROM locate_permits r
JOIN (SELECT DISTINCT ON (fulladdress) * FROM address_points ORDER BY fid) a ON fulladdress = nullif(address, '')
ANTI JOIN point_touches t ON table_name = 'parcels' AND t.fid = match_fid AND t.x = a.x AND t.y = a.y
WHERE notes = 'geocode'
