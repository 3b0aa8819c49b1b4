-- uses: clean_county_permits
SELECT line_id, source_system, year,
    row_number() OVER (PARTITION BY year ORDER BY permit_issued_date, line_id) AS sort_position,
    permit_number, geocode, permit_issued_date, address, dwellings,
    permit_number IS NOT NULL AND count(DISTINCT source_system) OVER (PARTITION BY permit_number) > 1 AS in_both
FROM clean_county_permits JOIN county_lines USING (line_id)
