WITH typed AS (
    SELECT 'city' AS jurisdiction, geocode AS raw_geocode, line_id FROM city_lines
    UNION
    SELECT 'county', geo_code, line_id FROM county_lines
), repaired AS (
    SELECT *, regexp_replace(replace(replace(raw_geocode, ' ', ''), '-', ''), '\.0$', '') AS bare,
        CASE
            WHEN regexp_full_match(bare, '\d{16}') THEN '0' || bare
            WHEN regexp_full_match(bare, '\d{17}') THEN bare
        END AS repaired_geocode
    FROM typed
    WHERE NOT regexp_full_match(raw_geocode, '\d{17}')
)
SELECT jurisdiction, raw_geocode, repaired_geocode, count(*) AS n_lines,
    coalesce(repaired_geocode IN (SELECT parcelid FROM parcels), false) AS finds_parcel
FROM repaired
GROUP BY jurisdiction, raw_geocode, repaired_geocode
