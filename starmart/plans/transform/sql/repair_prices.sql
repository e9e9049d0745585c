-- uses: cell_values
SELECT ordem, amount AS preco,
       CASE WHEN preco_unitario IS NULL THEN 'missing'
            WHEN amount IS NULL THEN 'invalid'
            WHEN preco_unitario LIKE '%.,%' THEN 'repaired'
            ELSE 'clean' END AS status
FROM raw_vendas LEFT JOIN cell_values ON cell = preco_unitario
