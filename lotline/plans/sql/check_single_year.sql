-- uses: city_line_values
WITH files AS (
    SELECT DISTINCT source_file, split_part(source_file, '/', -1) AS file_name,
        regexp_extract(file_name, '[0-9]+') AS digits
    FROM city_lines
), judged AS (
    SELECT * FROM city_line_values WHERE NOT rejected AND NOT is_master AND dwellings <> 0
), counted AS (
    SELECT source_file, split_part(file_name, '.', 1) AS dataset,
        CASE WHEN length(digits) = 4 THEN digits::INT END AS name_year,
        count(line_id) AS n_lines, count(DISTINCT year) AS n_years, min(year) AS first_year, max(year) AS last_year
    FROM files LEFT JOIN judged USING (source_file)
    GROUP BY ALL
)
SELECT *, n_years = 1 AS single_year, coalesce(n_years = 1 AND first_year = name_year, false) AS matches_name
FROM counted
