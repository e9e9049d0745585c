-- The lines that count in each export, split into cells (null if the quoting is broken), and
-- numbered so that the header is line 0.
WITH lines AS (
    SELECT ordem, arquivo, regexp_extract(arquivo, '^(clientes|produtos|lojas|vendas)') AS kind,
           if(ordem = min(ordem) OVER (PARTITION BY arquivo),
              regexp_replace(texto, '^\x{FEFF}', ''), texto) AS line
    FROM export_lines
)
SELECT ordem, arquivo, kind,
       row_number() OVER (PARTITION BY arquivo ORDER BY ordem) - if(kind = 'lojas', 4, 1) AS number,
       CASE WHEN regexp_full_match(line || ',', '(?s)(("([^"]|"")*"|[^",][^,]*|),)*')
            THEN [if(cell LIKE '"%', replace(cell[2:-3], '""', '"'), cell[:-2])
                  FOR cell IN regexp_extract_all(line || ',', '(?s)("([^"]|"")*"|[^",][^,]*|),')]
       END AS cells
FROM lines
WHERE kind <> '' AND regexp_matches(line, '[^ ]')
