-- uses: county_housing_lines, clean_county_permits
WITH worded AS (
    SELECT line_id, keyword,
        [word FOR word IN regexp_extract_all(lower(description), '[a-z]+')
            IF word IN ('sfr', 'sf', 'single', 'duplex', 'multi')] AS words
    FROM county_housing_lines
)
-- Keywords that mean the same have the same first letter.
SELECT line_id, permit_number, dwellings, keyword, words[1] AS word_keyword,
    CASE
        WHEN len(words) = 0 THEN 'no_whole_word'
        WHEN len([word FOR word IN words IF word[1] <> keyword[1]]) > 0 THEN 'conflict'
    END AS doubt
FROM worded JOIN clean_county_permits USING (line_id)
WHERE doubt IS NOT NULL
