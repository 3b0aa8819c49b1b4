-- uses: residential_lines
SELECT year, permit_number, geocode,
    any_value(COLUMNS(['address', 'permit_type', 'dwellings']) ORDER BY address, dwellings, line_id),
    count(*) FILTER (dwellings >= 3 AND construction_type = 'Commercial Construction') > 0 AS filed_commercial
FROM residential_lines
WHERE dwellings >= 1
GROUP BY year, permit_number, geocode
