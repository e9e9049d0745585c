-- The column names of each export that has a readable header; null for an unnamed column.
-- uses: export_text
SELECT arquivo, kind,
       [if(name = '' OR name LIKE 'Unnamed%' OR list_position(trimmed, name) < place, NULL, name)
        FOR name, place IN trimmed] AS names
FROM (
    SELECT *, [regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
               FOR cell IN cells] AS trimmed
    FROM export_text
    WHERE number = 0 AND cells IS NOT NULL
)
