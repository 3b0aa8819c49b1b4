-- uses: located_rows
SELECT year, permit_number, old_geocode, geocode, address, dwellings,
    override_line_id IS NOT NULL AS overridden, notes, x, y
FROM located_rows
WHERE run = 'corrected'
