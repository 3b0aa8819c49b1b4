-- uses: clean_city_permits, parcel_areas
WITH credited AS (
    SELECT year, geocode, count(*) AS n_permits, sum(dwellings)::BIGINT AS new_units
    FROM (SELECT DISTINCT ON (year, permit_number) * FROM clean_city_permits WHERE geocode <> '' ORDER BY geocode)
    GROUP BY ALL
)
SELECT credited.*, fid AS parcel_fid, acres, floor(new_units / acres) AS duac
FROM credited
LEFT JOIN (SELECT DISTINCT ON (parcelid) * FROM parcel_areas WHERE acres IS NOT NULL ORDER BY fid) ON parcelid = geocode
