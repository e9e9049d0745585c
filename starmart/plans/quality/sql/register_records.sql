-- The records of the three registers, with a typed id and their other cells as a list.
-- uses: cell_values
SELECT table_name, ordem, id, cells
FROM (
    SELECT 'raw_clientes' AS table_name, ordem, id_cliente AS cell,
           [nome_completo, genero, data_de_nacimento] AS cells FROM raw_clientes
    UNION ALL SELECT 'raw_produtos', ordem, id_produto,
           [nome_produto, categoria, marca, preco_unit, custo_unit] FROM raw_produtos
    UNION ALL SELECT 'raw_lojas', ordem, id_loja, [cidade, estado, pais] FROM raw_lojas
)
LEFT JOIN cell_values USING (cell)
