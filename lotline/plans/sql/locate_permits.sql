-- uses: located_rows
SELECT year, permit_number, geocode, address, dwellings, notes, match_fid, x, y FROM located_rows WHERE run = 'city'
