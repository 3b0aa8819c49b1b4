-- The kept columns of each archived sheet.
SELECT source_file, row_no AS header_row, replace(lower(cell), ' ', '_') AS column_name, min(col_no) AS col_no
FROM (
    SELECT source_file, row_no, unnest(cells) AS cell, generate_subscripts(cells, 1) AS col_no
    FROM sheet_rows
    WHERE row_no = CASE WHEN starts_with(split_part(source_file, '/', -1), 'city_') THEN 5 ELSE 1 END
)
WHERE cell <> ''
GROUP BY ALL
