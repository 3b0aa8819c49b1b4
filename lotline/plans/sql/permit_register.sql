-- uses: clean_city_permits, clean_county_permits
SELECT jurisdiction, year, permit_number, geocode, address, dwellings, permit_issued_date::DATE AS issued_on,
    CASE
        WHEN dwellings = 1 THEN 'single' WHEN dwellings = 2 THEN 'duplex' WHEN dwellings >= 3 THEN 'multi'
        WHEN dwellings < 0 THEN 'loss' ELSE 'unknown'
    END AS size_class,
    count(*) OVER (PARTITION BY jurisdiction, year, permit_number) AS n_rows
FROM (
    SELECT 'city' AS jurisdiction, * FROM clean_city_permits
    UNION ALL BY NAME
    SELECT 'county' AS jurisdiction, * FROM clean_county_permits WHERE permit_number IS NOT NULL AND year IS NOT NULL
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY jurisdiction, year, permit_number ORDER BY geocode, address, dwellings, line_id
)
