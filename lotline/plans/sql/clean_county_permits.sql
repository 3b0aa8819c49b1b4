-- uses: county_housing_lines
SELECT line_id, year(permit_issued_date)::INT AS year, permit_id AS permit_number,
    replace(geo_code, '-', '') AS geocode,
    permit_issued_date, upper(property_address) AS address,
    CASE keyword WHEN 'multi' THEN NULL WHEN 'duplex' THEN 2 ELSE 1 END AS dwellings,
    keyword = 'multi' AS needs_review, type_of_work AS permit_type, description, property_city AS city
FROM county_housing_lines
