-- uses: located_rows, locate_permits
SELECT year, permit_number, retry.geocode, retry.notes, retry.match_fid, retry.x, retry.y
FROM located_rows retry JOIN locate_permits stored USING (year, permit_number)
WHERE run = 'retry' AND retry.geocode IS NOT DISTINCT FROM stored.geocode AND stored.notes IS NULL
