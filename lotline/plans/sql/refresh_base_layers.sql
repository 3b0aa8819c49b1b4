-- uses: reproject_features
WITH latest AS (
    SELECT layer, fid, record_id,
        CASE layer WHEN 'parcels' THEN parcelid WHEN 'addrs' THEN fulladdress ELSE name END AS label
    FROM source_features
    WHERE layer IN ('parcels', 'condos', 'annexations', 'nhoods', 'ufda_regions', 'addrs')
    QUALIFY row_number() OVER (PARTITION BY layer, fid ORDER BY edited_at DESC NULLS LAST, record_id DESC) = 1
)
SELECT latest.*, count(x)::INT AS n_vertices, min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y
FROM latest LEFT JOIN reproject_features USING (record_id)
GROUP BY ALL
