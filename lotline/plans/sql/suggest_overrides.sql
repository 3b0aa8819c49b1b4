-- uses: located_rows, address_points
-- The distance function counts bytes, so each pair's characters are first replaced by one-byte stand-ins.
WITH pairs AS (
    SELECT r.*, a.fid AS addr_fid, a.fulladdress, a.parcelid, a.roadname AS stored,
        array_to_string(list_distinct(string_split(r.roadname || a.roadname, '')), '') AS alphabet,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS stand_ins
    FROM located_rows r JOIN address_points a USING (addnum)
    WHERE run = 'city' AND notes IS NULL AND a.roadname <> ''
)
SELECT year, permit_number, geocode, addr_fid,
    levenshtein(translate(roadname, alphabet, stand_ins), translate(stored, alphabet, stand_ins))::INT AS edits,
    fulladdress AS new_address, parcelid AS new_geocode
FROM pairs
WHERE edits <= 2
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY edits, addr_fid) = 1
