-- uses: measured_permits
SELECT year, permit_number, geocode, address, dwellings, n_parcels, acres, duac
FROM measured_permits
WHERE run = 'county' AND n_parcels > 0
