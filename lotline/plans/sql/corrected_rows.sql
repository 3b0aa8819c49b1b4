-- uses: clean_city_permits, load_overrides
SELECT year, c.permit_number, c.geocode AS old_geocode, o.line_id AS override_line_id,
    CASE WHEN o.line_id IS NULL THEN c.address ELSE o.address END AS address,
    CASE WHEN o.line_id IS NULL THEN c.geocode ELSE o.geocode END AS geocode,
    dwellings
FROM clean_city_permits c LEFT JOIN load_overrides o ON o.permit_number = c.permit_number AND line_status = 'active'
