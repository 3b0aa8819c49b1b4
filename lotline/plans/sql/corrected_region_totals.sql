-- uses: measured_permits, permit_touches, load_overrides
-- Region totals after the corrections, where only the lines that come from workbooks have a source_file.
SELECT year, layer, name, ['single', 'duplex', 'multi'][least(dwellings, 3)] AS size_class,
    count(*) AS n_permits, sum(dwellings)::BIGINT AS sum_dwellings,
    count(source_file) AS uploaded_permits, count(line_id) AS corrected_permits
FROM measured_permits
JOIN (SELECT DISTINCT run, year, permit_number, layer, name FROM permit_touches JOIN region_shapes USING (fid)
      WHERE table_name = 'region_shapes') USING (run, year, permit_number)
JOIN (SELECT DISTINCT year(l.permit_issued_date)::INT AS year, l.permit_number, l.source_file FROM city_lines l)
    USING (year, permit_number)
LEFT JOIN (SELECT permit_number, line_id FROM load_overrides WHERE line_status = 'active') USING (permit_number)
WHERE run = 'corrected' AND n_parcels > 0 AND dwellings >= 1
GROUP BY ALL
