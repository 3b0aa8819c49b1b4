-- uses: region_members
SELECT year, name,
    row_number() OVER (PARTITION BY year, name ORDER BY duac DESC, dwellings DESC, permit_number)::INT AS place,
    permit_number, address, dwellings, acres, duac
FROM region_members
WHERE layer = 'nhoods' AND dwellings >= 3
QUALIFY place <= 5
