-- uses: located_rows, point_touches
SELECT DISTINCT run, year, permit_number, table_name, fid FROM located_rows JOIN point_touches USING (x, y)
