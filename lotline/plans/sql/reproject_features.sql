-- uses: shape_rings, shape_measures
WITH vertices AS (
    SELECT fid AS record_id, polygon_no, ring_no, generate_subscripts(ring, 1)::INT AS vertex_no, unnest(ring) AS v
    FROM shape_rings JOIN shape_measures USING (table_name, fid)
    WHERE table_name = 'source_features' AND fault IS NULL
    UNION ALL
    SELECT record_id, 1, 1, 1, position_xy
    FROM source_features
    WHERE layer = 'addrs' AND isfinite(position_xy.x) AND isfinite(position_xy.y)
), convertible AS (
    SELECT vertices.*, srid
    FROM vertices JOIN source_features USING (record_id)
    QUALIFY srid = 2256
        OR srid IN (4269, 4326) AND bool_and(abs(v.x) <= 180 AND abs(v.y) < 90) OVER (PARTITION BY record_id)
), latitudes AS (
    SELECT latitude, sqrt(1 - pow(1 - 1 / 298.257222101::DOUBLE, 2)) AS e, e * sin(radians(latitude)) AS e_sin,
        cos(radians(latitude)) / sqrt(1 - e_sin * e_sin) AS m,
        tan(pi() / 4 - radians(latitude) / 2) / pow((1 - e_sin) / (1 + e_sin), e / 2) AS t
    FROM (SELECT v.y AS latitude FROM convertible WHERE srid <> 2256 UNION SELECT unnest([49, 45, 44.25]))
), cone AS (
    SELECT ln(north.m / south.m) / ln(north.t / south.t) AS n,
        6378137 / 0.3048::DOUBLE * north.m / (n * pow(north.t, n)) AS scale, scale * pow(origin.t, n) AS origin_radius
    FROM latitudes north JOIN latitudes south USING (e) JOIN latitudes origin USING (e)
    WHERE north.latitude = 49 AND south.latitude = 45 AND origin.latitude = 44.25
)
SELECT record_id, polygon_no, ring_no, vertex_no,
    CASE WHEN srid = 2256 THEN v.x ELSE 1968503.937 + c.scale * pow(t, c.n) * sin(c.n * radians(v.x + 109.5)) END AS x,
    CASE
        WHEN srid = 2256 THEN v.y ELSE c.origin_radius - c.scale * pow(t, c.n) * cos(c.n * radians(v.x + 109.5))
    END AS y
FROM (SELECT *, (SELECT cone FROM cone) AS c FROM convertible) LEFT JOIN latitudes ON latitude = v.y
