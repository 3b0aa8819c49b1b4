-- uses: measured_permits
SELECT run, year, CASE run WHEN 'county' THEN 'county' ELSE 'city' END AS jurisdiction,
    count(*) AS tot_permits, sum(dwellings)::BIGINT AS tot_dwellings,
    sum(dwellings) FILTER (tested = 1)::BIGINT AS sd,
    sum(dwellings) FILTER (dwellings = 2)::BIGINT AS dup_units, count(*) FILTER (dwellings = 2) AS dup_permits,
    sum(dwellings) FILTER (tested >= 3)::BIGINT AS md_units, count(*) FILTER (dwellings >= 3) AS md_permits,
    coalesce(tot_dwellings, 0) = coalesce(sd, 0) + coalesce(dup_units, 0) + coalesce(md_units, 0) AS balanced,
    sum(unlocated_rows)::BIGINT AS unlocated_rows, count(acres) AS measured_permits, coalesce(sum(duac), 0) AS sum_duac,
    count(*) FILTER (dwellings IS NULL) AS review_permits
FROM (SELECT *, CASE run WHEN 'three lookups' THEN row_sum ELSE dwellings END AS tested FROM measured_permits)
GROUP BY run, year
