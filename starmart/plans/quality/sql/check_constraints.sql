-- uses: cell_values
WITH rules(table_name, column_name, rule, max_length) AS (VALUES
    ('raw_clientes', 'id_cliente', 'not_null', NULL),
    ('raw_clientes', 'id_cliente', 'unique', NULL),
    ('raw_clientes', 'nome_completo', 'not_null', NULL),
    ('raw_clientes', 'nome_completo', 'length', 150),
    ('raw_produtos', 'id_produto', 'not_null', NULL),
    ('raw_produtos', 'id_produto', 'unique', NULL),
    ('raw_produtos', 'nome_produto', 'not_null', NULL),
    ('raw_produtos', 'nome_produto', 'length', 150),
    ('raw_produtos', 'categoria', 'length', 100),
    ('raw_produtos', 'marca', 'length', 100),
    ('raw_produtos', 'preco_unit', 'range', NULL),
    ('raw_produtos', 'custo_unit', 'range', NULL),
    ('raw_lojas', 'id_loja', 'not_null', NULL),
    ('raw_lojas', 'id_loja', 'unique', NULL),
    ('raw_lojas', 'cidade', 'length', 100),
    ('raw_lojas', 'estado', 'length', 100),
    ('raw_lojas', 'pais', 'length', 100)
), cells AS (
    FROM raw_clientes UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (ordem))))
    UNION ALL
    FROM raw_produtos UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (ordem))))
    UNION ALL
    FROM raw_lojas UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (ordem))))
)
SELECT table_name, column_name, rule,
       CASE rule
           WHEN 'not_null' THEN count(ordem) - if(column_name LIKE 'id%', count(id), count(cell))
           WHEN 'unique' THEN count(id) - count(DISTINCT id)
           WHEN 'range' THEN count(*) FILTER (exceeds_money)
           ELSE count(*) FILTER (length(if(table_name = 'raw_lojas', trimmed, cell)) > max_length)
       END AS violations,
       violations = 0 AS passed
FROM rules LEFT JOIN cells USING (column_name) LEFT JOIN cell_values USING (cell)
GROUP BY table_name, column_name, rule
