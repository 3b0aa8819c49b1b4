-- uses: located_rows
SELECT line_id, permit_number, geocode, address, dwellings, notes, match_fid, x, y
FROM located_rows
WHERE run = 'county'
