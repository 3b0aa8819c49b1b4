-- uses: city_line_values
SELECT *
FROM city_line_values
WHERE NOT rejected AND NOT is_master AND dwellings <> 0
    AND permit_type IN ('BNSFR', 'BNSFT', 'BNRDX', 'BNMRA', 'BNMRB', 'BNROS', 'BNCON', 'BAARC', '', 'None')
