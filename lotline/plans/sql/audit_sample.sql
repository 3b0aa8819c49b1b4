-- uses: locate_permits
SELECT year, notes,
    row_number() OVER (
        same_group ORDER BY sha256(permit_number || coalesce('|' || geocode, '')), permit_number
    )::INT AS draw_no,
    permit_number, geocode, count(*) OVER same_group AS group_rows
FROM locate_permits
WHERE notes IS NOT NULL
WINDOW same_group AS (PARTITION BY year, notes)
QUALIFY draw_no <= 25
