-- uses: located_rows, permit_touches, parcel_areas
WITH permits AS (
    SELECT run, year, permit_number,
        first(COLUMNS(['address', 'dwellings', 'permit_issued_date'])
            ORDER BY CASE run WHEN 'corrected' THEN old_geocode ELSE geocode END, address, dwellings, line_id),
        sum(dwellings) AS row_sum, count(*) FILTER (notes IS NULL) AS unlocated_rows
    FROM located_rows
    WHERE year IS NOT NULL AND permit_number IS NOT NULL
    GROUP BY run, year, permit_number
), land AS (
    SELECT run, year, permit_number, min(geocode) AS geocode, count(*) AS n_parcels, sum(area_sqft) / 43560 AS acres
    FROM permit_touches JOIN parcels USING (fid) JOIN parcel_areas USING (fid)
    WHERE table_name = 'parcels'
    GROUP BY ALL
)
SELECT *, floor(dwellings / acres) AS duac FROM permits LEFT JOIN land USING (run, year, permit_number)
