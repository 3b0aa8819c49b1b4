-- Every ring of every shape, delivered ones too. A missing or empty level gives one row with a null ring.
WITH shapes AS (
    SELECT 'parcels' AS table_name, fid, geometry FROM parcels
    UNION ALL SELECT 'condos', fid, geometry FROM condos
    UNION ALL SELECT 'annexations', fid, geometry FROM annexations
    UNION ALL SELECT 'region_shapes', fid, geometry FROM region_shapes
    UNION ALL SELECT 'source_features', record_id, geometry FROM source_features WHERE layer <> 'addrs'
), polygons AS (
    SELECT table_name, fid, geometry IS NULL AS is_missing, unnest(geometry) AS polygon,
        unnest(generate_series(1, greatest(len(geometry), 1)))::INT AS polygon_no
    FROM shapes
)
SELECT table_name, fid, is_missing, polygon_no, unnest(polygon) AS ring,
    unnest(generate_series(1, greatest(len(polygon), 1)))::INT AS ring_no
FROM polygons
