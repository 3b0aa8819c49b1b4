-- uses: clean_city_permits
-- A permit without geocodes gets a node of its own, so that it is a site too.
WITH RECURSIVE uses AS (
    SELECT permit_number, year, nullif(geocode, '') AS parcel,
        coalesce('g' || parcel, 'g' || min(parcel) OVER (PARTITION BY permit_number), 'p' || permit_number) AS node
    FROM clean_city_permits
), links AS MATERIALIZED (
    SELECT DISTINCT a.node, b.node AS other FROM uses a JOIN uses b USING (permit_number)
), reached(origin, node) AS (
    SELECT node, node FROM uses UNION SELECT origin, other FROM reached JOIN links USING (node)
)
SELECT DISTINCT permit_number, min(permit_number) OVER site AS site_id,
    count(DISTINCT permit_number) OVER site AS site_permits, count(DISTINCT parcel) OVER site AS site_geocodes,
    min(year) OVER site AS first_year, max(year) OVER site AS last_year
FROM uses JOIN (SELECT node, min(origin) AS root FROM reached GROUP BY node) USING (node)
WINDOW site AS (PARTITION BY root)
