WITH split AS (
    SELECT line_id,
        CASE WHEN ends_with(line_text, chr(13)) THEN line_text[:-2] ELSE line_text END AS text,
        [trim(field, ' ') FOR field IN string_split(text, ',' || chr(9))] AS parts,
        CASE WHEN len(parts) = 3 AND parts[1] <> '' THEN parts END AS fields
    FROM override_lines
)
SELECT line_id,
    CASE
        WHEN trim(text, ' ') = '' THEN 'blank'
        WHEN fields IS NULL THEN 'malformed'
        WHEN line_id = min(line_id) OVER (PARTITION BY fields[1]) THEN 'active'
        ELSE 'duplicate'
    END AS line_status,
    fields[1] AS permit_number, fields[2] AS address, nullif(fields[3], '') AS geocode
FROM split
