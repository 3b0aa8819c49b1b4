-- uses: county_line_values
SELECT *, regexp_extract(lower(description), 'sfr|sf|single|duplex|multi') AS keyword
FROM county_line_values
WHERE type_of_work = 'New Construction' AND lower(property_city) IN ('missoula', 'bonner') AND keyword <> ''
    AND (issued_date IS NULL OR permit_issued_date IS NOT NULL)
