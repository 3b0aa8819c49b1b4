-- Each county line with its missing-value marks as nulls and its date read.
WITH blanked AS (
    SELECT line_id, source_file, source_system,
        nullif(nullif(nullif(nullif(nullif(
            COLUMNS('permit_id|geo_code|issued_date|property_address|type_of_work|description|property_city'),
            'na'), 'n/a'), 'NA'), 'N/A'), 'nan')
    FROM county_lines
)
SELECT *,
    trim(issued_date, ' ') AS date_text,
    CASE
        WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') THEN try_strptime(date_text, '%Y-%m-%d')
        WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(date_text, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(date_text, '\d\d?/\d\d?/\d{4}') THEN try_strptime(date_text, '%m/%d/%Y')
        WHEN regexp_full_match(date_text, '\d{5}') THEN TIMESTAMP '1899-12-30' + to_days(date_text::INT)
    END AS permit_issued_date
FROM blanked
