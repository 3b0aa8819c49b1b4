-- uses: permit_register
SELECT county.year, county.permit_number, geocode, count(*) OVER same_permit AS n_candidates,
    city.year AS city_year, city.permit_number AS city_permit_number,
    (county.issued_on - city.issued_on)::INT AS days_apart,
    coalesce(county.dwellings = city.dwellings, false) AS same_dwellings
FROM permit_register county JOIN permit_register city USING (geocode)
WHERE county.jurisdiction = 'county' AND city.jurisdiction = 'city' AND geocode <> '' AND abs(days_apart) <= 90
WINDOW same_permit AS (PARTITION BY county.year, county.permit_number)
QUALIFY row_number() OVER (same_permit ORDER BY abs(days_apart), city.issued_on, city.permit_number) = 1
