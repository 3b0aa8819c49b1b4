-- uses: locate_permits
SELECT DISTINCT ON (year, permit_number) year, permit_number, dwellings, x, y
FROM locate_permits
WHERE notes IS NOT NULL
ORDER BY geocode
