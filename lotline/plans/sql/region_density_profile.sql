-- uses: region_members, permit_touches, parcel_areas
WITH land AS (
    SELECT DISTINCT layer, name, fid, area_sqft
    FROM region_members JOIN permit_touches USING (year, permit_number) JOIN parcel_areas USING (fid)
    WHERE run = 'city' AND table_name = 'parcels' AND dwellings >= 1
), profile AS (
    SELECT layer, name, count(*) AS n_permits, sum(dwellings)::BIGINT AS sum_dwellings,
        median(duac) AS median_duac, max(duac) AS max_duac,
        (
            SELECT sum(area_sqft) / 43560 FROM land l WHERE l.layer = m.layer AND l.name IS NOT DISTINCT FROM m.name
        ) AS land_acres
    FROM region_members m
    WHERE dwellings >= 1
    GROUP BY layer, name
)
SELECT *, sum_dwellings / land_acres AS net_duac FROM profile
