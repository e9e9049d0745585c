-- uses: export_headers, export_data_lines
WITH records AS (
    SELECT arquivo,
           list_count([if(name IS NULL, NULL, cells[place]) FOR name, place IN names]) AS filled
    FROM export_data_lines
    WHERE is_record
)
SELECT arquivo,
       coalesce(array_to_string(names, '|'), '') AS kept_columns,
       (len(names) - list_count(names))::INT AS dropped_columns,
       count(*) FILTER (filled > 0) AS kept_records,
       count(*) FILTER (filled = 0) AS blank_records
FROM export_headers LEFT JOIN records USING (arquivo)
GROUP BY ALL
