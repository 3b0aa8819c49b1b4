-- uses: located_rows
SELECT year, permit_number, geocode, address, dwellings,
    CASE
        WHEN geocode IS NULL OR geocode = '' THEN 'missing'
        WHEN geocode IN (SELECT parcelid FROM parcels UNION SELECT parcelid FROM addrs) THEN 'no_geometry'
        WHEN NOT regexp_full_match(geocode, '\d{17}') THEN 'malformed'
        ELSE 'unknown'
    END AS geocode_problem,
    CASE
        WHEN address = '' THEN 'missing'
        WHEN address IN (SELECT fulladdress FROM addrs) THEN 'no_geometry'
        WHEN addnum IS NULL THEN 'unparsable'
        ELSE 'unknown'
    END AS address_problem
FROM located_rows
WHERE run = 'city' AND notes IS NULL
