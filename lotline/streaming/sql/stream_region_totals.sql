-- uses: region_members, measured_permits
SELECT date_trunc('month', permit_issued_date)::DATE AS month_start, name,
    count(*) AS n_permits, sum(m.dwellings)::BIGINT AS sum_dwellings
FROM region_members m JOIN measured_permits USING (year, permit_number)
WHERE run = 'city' AND layer = 'nhoods' AND m.dwellings >= 1
GROUP BY ALL
