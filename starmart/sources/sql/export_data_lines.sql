-- The data lines of the exports, with null tokens read as null.
-- uses: export_text, export_headers
SELECT ordem, arquivo, kind, names,
       coalesce(len(cells) <= len(names), false) AS is_record,
       [if(cell IN ('', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null',
                    'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN',
                    '-1.#QNAN'), NULL, cell) FOR cell IN cells] AS cells
FROM export_text JOIN export_headers USING (arquivo, kind)
WHERE number > 0
