-- uses: county_permit_density, permit_touches
SELECT year, layer, name, CASE dwellings WHEN 1 THEN 'single' WHEN 2 THEN 'duplex' ELSE 'multi' END AS size_class,
    count(*) AS n_permits, sum(dwellings)::BIGINT AS sum_dwellings
FROM (
    SELECT DISTINCT year, permit_number, dwellings, layer, name
    FROM county_permit_density JOIN permit_touches USING (year, permit_number) JOIN region_shapes USING (fid)
    WHERE run = 'county' AND table_name = 'region_shapes' AND dwellings >= 1
)
GROUP BY ALL
