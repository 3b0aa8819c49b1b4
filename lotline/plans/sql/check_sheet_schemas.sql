-- uses: sheet_columns, promote_sheet_headers
WITH files AS (
    SELECT source_file,
        CASE
            WHEN starts_with(split_part(source_file, '/', -1), 'city_')
                THEN ['permit_number', 'geocode', 'permit_issued_date', 'address', 'subtype', 'number_of_dwellings']
            ELSE ['permit_id', 'geo_code', 'issued_date', 'property_address', 'type_of_work', 'description',
                'property_city']
        END AS required,
        ARRAY(SELECT column_name FROM sheet_columns c WHERE c.source_file = f.source_file) AS named,
        ARRAY(
            SELECT DISTINCT column_name FROM promote_sheet_headers p
            WHERE p.source_file = f.source_file AND cell_value IS NOT NULL
        ) AS filled,
        (SELECT count(DISTINCT row_no) FROM promote_sheet_headers p WHERE p.source_file = f.source_file) AS n_lines
    FROM (SELECT DISTINCT source_file FROM sheet_rows) f
)
SELECT source_file, n_lines,
    coalesce(array_to_string(list_sort([n FOR n IN required IF n NOT IN named]), ','), '') AS missing_columns,
    coalesce(array_to_string(list_sort([n FOR n IN named IF n NOT IN required]), ','), '') AS extra_columns,
    coalesce(array_to_string(list_sort([n FOR n IN named IF NOT list_contains(filled, n)]), ','), '') AS empty_columns,
    list_has_all(named, required) AS conforms
FROM files
