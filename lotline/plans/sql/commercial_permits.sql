-- uses: city_line_values
SELECT year, permit_number,
    any_value(
        COLUMNS(['geocode', 'permit_issued_date', 'address', 'permit_type', 'dwellings', 'description', 'valuation'])
        ORDER BY address, dwellings, line_id
    )
FROM city_line_values
WHERE NOT rejected AND NOT is_master AND permit_type IN ('BNCON', 'BNCOP', 'BNCSC', 'BNCSS', 'BNCID', 'BNRHM', 'BO/S/C')
GROUP BY year, permit_number
