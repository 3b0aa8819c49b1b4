-- uses: clean_city_permits, clean_county_permits
SELECT jurisdiction, year, permit_number, geocode, permit_issued_date, address, dwellings, permit_type, description
FROM (
    SELECT 'city' AS jurisdiction, * FROM clean_city_permits
    UNION ALL BY NAME
    SELECT 'county' AS jurisdiction, * FROM clean_county_permits
)
