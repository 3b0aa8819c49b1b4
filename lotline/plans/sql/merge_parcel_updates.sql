-- uses: delivered_parcel_edges, parcel_areas
WITH rings AS (
    SELECT record_id, ring_no, abs(sum((x2 - x1) * ((y1 - y0) + (y2 - y0)))) / 2 AS area
    FROM delivered_parcel_edges
    GROUP BY record_id, polygon_no, ring_no
), delivered AS (
    SELECT fid, parcelid, geocode, sum(CASE WHEN ring_no = 1 THEN area ELSE -area END) AS area_sqft
    FROM rings JOIN source_features USING (record_id)
    GROUP BY ALL
)
SELECT fid, CASE WHEN fid IN (SELECT fid FROM parcels) THEN 'updated' ELSE 'inserted' END AS merge_action,
    parcelid, geocode, area_sqft
FROM delivered
UNION ALL
SELECT fid, 'kept', parcels.parcelid, geocode, area_sqft
FROM parcels JOIN parcel_areas USING (fid) ANTI JOIN delivered USING (fid)
