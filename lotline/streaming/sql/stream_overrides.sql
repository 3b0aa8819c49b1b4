-- uses: corrected_rows
SELECT *, geocode IS NOT DISTINCT FROM 'REMOVE' AS removed FROM corrected_rows WHERE override_line_id IS NOT NULL
