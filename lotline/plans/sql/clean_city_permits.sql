-- uses: residential_lines
SELECT year, permit_number, geocode,
    any_value(
        COLUMNS([
            'permit_issued_date', 'address', 'permit_type', 'dwellings', 'construction_type', 'description', 'valuation'
        ])
        ORDER BY address, dwellings, line_id
    ),
    'Missoula' AS city
FROM residential_lines
GROUP BY year, permit_number, geocode
