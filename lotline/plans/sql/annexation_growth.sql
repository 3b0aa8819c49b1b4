-- uses: permit_touches, measured_permits
SELECT fid, annexed_on, count(permit_number) AS n_permits, coalesce(sum(dwellings), 0)::BIGINT AS sum_dwellings,
    CASE WHEN annexed_on IS NOT NULL THEN
        coalesce(sum(dwellings) FILTER (permit_issued_date::DATE < annexed_on), 0)::BIGINT
    END AS dwellings_before,
    sum_dwellings - dwellings_before AS dwellings_after
FROM annexations
LEFT JOIN (
    FROM permit_touches JOIN measured_permits USING (run, year, permit_number)
    WHERE run = 'city' AND table_name = 'annexations'
) USING (fid)
GROUP BY fid, annexed_on
