-- uses: permit_register
WITH permits AS (
    SELECT *, date_trunc('month', issued_on)::DATE AS month_start FROM permit_register
), months AS (
    SELECT jurisdiction,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM permits
    GROUP BY jurisdiction
), totals AS (
    SELECT jurisdiction, month_start,
        count(permit_number) AS n_permits, coalesce(sum(dwellings), 0)::BIGINT AS dwellings
    FROM months LEFT JOIN permits USING (jurisdiction, month_start)
    GROUP BY ALL
)
SELECT *, sum(dwellings) OVER (in_time ROWS 11 PRECEDING)::BIGINT AS dwellings_12m,
    dwellings - lag(dwellings, 12) OVER in_time AS year_change
FROM totals
WINDOW in_time AS (PARTITION BY jurisdiction ORDER BY month_start)
