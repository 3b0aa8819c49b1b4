-- Each distinct city line with its converted values.
WITH converted AS (
    SELECT DISTINCT * REPLACE (coalesce(address, '') AS address),
        year(permit_issued_date)::INT AS year,
        CASE WHEN subtype IS NULL THEN 'None' ELSE split_part(subtype, ' ', 1) END AS permit_type,
        CASE
            WHEN number_of_dwellings IS NULL THEN 0
            WHEN regexp_full_match(trim(number_of_dwellings, ' '), '-?[0-9]{1,9}([.][0-9]+)?')
                THEN regexp_extract(number_of_dwellings, '-?[0-9]+')::INT
        END AS dwellings
    FROM city_lines
)
SELECT *,
    permit_number IS NULL OR permit_issued_date IS NULL OR dwellings IS NULL AS rejected,
    contains(address, 'MSTR') AS is_master
FROM converted
