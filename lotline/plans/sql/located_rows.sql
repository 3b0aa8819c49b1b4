-- uses: clean_city_permits, clean_county_permits, corrected_rows, address_keys, address_points, interior_points
-- uses: refresh_base_layers, reproject_features
-- Every set of rows that a job locates, named by ``run``, against the stored or the delivered layers.
WITH runs AS (
    SELECT unnest(['city', 'three lookups', 'retry']) AS run, * FROM clean_city_permits
    UNION ALL BY NAME SELECT 'county' AS run, * FROM clean_county_permits
    UNION ALL BY NAME SELECT 'corrected' AS run, * FROM corrected_rows WHERE geocode IS DISTINCT FROM 'REMOVE'
), asked AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, CASE run WHEN 'retry' THEN 'delivered' ELSE 'stored' END AS edition, *
    FROM runs LEFT JOIN address_keys USING (address)
), delivered AS (
    SELECT * FROM source_features SEMI JOIN refresh_base_layers USING (record_id)
), lots AS (
    SELECT i.*, parcelid FROM interior_points i JOIN parcels USING (fid) WHERE edition = 'stored'
    UNION ALL
    SELECT i.*, parcelid
    FROM interior_points i JOIN delivered USING (fid) WHERE edition = 'delivered' AND layer = 'parcels'
), points AS (
    SELECT 'stored' AS edition, fid, x, y, parcelid, fulladdress, addnum, roadname FROM address_points
    UNION ALL
    SELECT 'delivered', fid, x, y, parcelid, fulladdress, addnum, roadname
    FROM delivered JOIN reproject_features USING (record_id) WHERE layer = 'addrs'
), matches AS (
    SELECT row_id, 1 AS attempt, 'geocode' AS notes, fid AS match_fid, x, y
    FROM asked JOIN lots USING (edition) WHERE geocode = parcelid AND geocode <> ''
    UNION ALL
    SELECT row_id, 2, 'fulladdr', fid, x, y
    FROM asked JOIN points USING (edition) WHERE address = fulladdress AND address <> ''
    UNION ALL
    SELECT row_id, 3, 'a.parcelid', fid, x, y
    FROM asked JOIN (SELECT DISTINCT ON (edition, parcelid) * FROM points ORDER BY fid) USING (edition)
    WHERE geocode = parcelid AND geocode <> ''
    UNION ALL
    SELECT row_id, 4, 'TH/C', fid, x, y
    FROM asked JOIN points USING (edition, addnum, roadname) WHERE run <> 'three lookups'
)
SELECT *
FROM asked LEFT JOIN (SELECT DISTINCT ON (row_id) * FROM matches ORDER BY attempt, match_fid) USING (row_id)
