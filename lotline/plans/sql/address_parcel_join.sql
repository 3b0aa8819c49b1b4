-- uses: address_points, point_touches
SELECT a.fid AS addr_fid, p.fid AS parcel_fid, coalesce(nullif(a.parcelid, '') = p.parcelid, false) AS same_id
FROM address_points a
LEFT JOIN point_touches t ON t.x = a.x AND t.y = a.y AND table_name = 'parcels'
LEFT JOIN parcels p ON p.fid = t.fid
