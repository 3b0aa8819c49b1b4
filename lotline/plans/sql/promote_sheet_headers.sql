-- uses: sheet_columns
SELECT DISTINCT source_file, row_no, column_name, cells[col_no] AS cell_value
FROM sheet_rows JOIN sheet_columns USING (source_file)
WHERE row_no > header_row
QUALIFY count(cell_value) OVER (PARTITION BY source_file, row_no) > 0
