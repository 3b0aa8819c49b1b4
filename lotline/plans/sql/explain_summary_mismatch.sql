-- uses: clean_city_permits
SELECT *, (row_sum = 1)::INT + (own_count = 2)::INT + (row_sum >= 3)::INT AS n_classes,
    own_count::BIGINT * (1 - n_classes) AS gap
FROM (
    SELECT year, permit_number, count(*) AS n_rows, first(dwellings ORDER BY geocode) AS own_count,
        sum(dwellings)::BIGINT AS row_sum
    FROM clean_city_permits
    GROUP BY ALL
)
WHERE n_classes <> 1
