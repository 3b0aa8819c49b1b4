-- uses: city_line_values, county_line_values
SELECT 'city' AS jurisdiction, line_id, 'no_permit_number' AS reason, source_file, NULL AS bad_value
FROM city_line_values WHERE permit_number IS NULL
UNION ALL
SELECT 'city', line_id, 'no_date', source_file, NULL FROM city_line_values WHERE permit_issued_date IS NULL
UNION ALL
SELECT 'city', line_id, 'bad_dwellings', source_file, number_of_dwellings FROM city_line_values WHERE dwellings IS NULL
UNION ALL
SELECT 'county', line_id, 'no_town', source_file, NULL
FROM county_line_values
WHERE property_city IS NULL
    AND coalesce(permit_id, geo_code, issued_date, property_address, type_of_work, description) IS NOT NULL
UNION ALL
SELECT 'county', line_id, 'bad_date', source_file, issued_date
FROM county_line_values WHERE issued_date IS NOT NULL AND permit_issued_date IS NULL
