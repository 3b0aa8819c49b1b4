-- uses: clean_county_permits, load_overrides
-- House number and street of every address that is ever looked up.
WITH steps AS (
    SELECT address,
        [w FOR w IN regexp_split_to_array(upper(address), '[ \t\x{A0},.]+') IF w <> ''] AS words,
        list_position([w IN ('UNIT', 'APT', 'STE', 'LOT') OR w[1] = '#' FOR w IN words], true) AS unit_at,
        words[2:coalesce(unit_at - 1, len(words))] AS street,
        CASE
            WHEN len(street) > 1 AND street[-1] IN (
                'ST', 'STREET', 'AVE', 'AVENUE', 'RD', 'ROAD', 'DR', 'DRIVE', 'LN', 'LANE', 'CT', 'COURT', 'WAY',
                'BLVD', 'BOULEVARD', 'PL', 'PLACE'
            ) THEN street[:-2]
            ELSE street
        END AS bare,
        regexp_full_match(words[1], '[0-9]{1,9}') AND len(street) > 0 AS has_keys
    FROM (
        SELECT address FROM city_lines
        UNION SELECT address FROM clean_county_permits
        UNION SELECT address FROM load_overrides
    )
)
SELECT address, CASE WHEN has_keys THEN words[1]::INT END AS addnum,
    CASE WHEN has_keys THEN
        array_to_string(CASE WHEN len(bare) > 1 AND bare[1] IN ('N', 'S', 'E', 'W') THEN bare[2:] ELSE bare END, ' ')
    END AS roadname
FROM steps
