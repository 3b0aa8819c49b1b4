-- uses: shape_measures
SELECT p.fid, parcelid, area AS area_sqft, area / 43560 AS acres, min_x, min_y, max_x, max_y
FROM parcels p LEFT JOIN shape_measures m ON table_name = 'parcels' AND m.fid = p.fid AND fault IS NULL
