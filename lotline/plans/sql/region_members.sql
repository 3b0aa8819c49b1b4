-- uses: permit_density, permit_touches
SELECT DISTINCT permit_density.*, layer, name
FROM permit_density JOIN permit_touches USING (year, permit_number) JOIN region_shapes USING (fid)
WHERE run = 'city' AND table_name = 'region_shapes'
