-- uses: clean_city_permits, clean_county_permits, load_overrides
SELECT check_name, key_value, count(*) AS n_rows
FROM (
    SELECT 'city_permit' AS check_name, permit_number AS key_value FROM clean_city_permits
    UNION ALL SELECT 'county_permit', permit_number FROM clean_county_permits
    UNION ALL SELECT 'override', permit_number FROM load_overrides
    UNION ALL SELECT 'parcel_id', parcelid FROM parcels
    UNION ALL SELECT 'full_address', fulladdress FROM addrs
    UNION ALL SELECT 'address_parcel', parcelid FROM addrs
)
WHERE key_value <> ''
GROUP BY ALL
HAVING count(*) > 1
