-- uses: export_headers, export_data_lines
SELECT c.kind, column_name,
       count(ordem) AS records,
       count(cells[list_position(names, column_name)]) AS non_null
FROM (SELECT DISTINCT kind, unnest(names) AS column_name FROM export_headers) c
LEFT JOIN export_data_lines d ON d.kind = c.kind AND is_record
WHERE column_name IS NOT NULL
GROUP BY ALL
