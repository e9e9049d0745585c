-- uses: export_data_lines
SELECT ordem, arquivo,
       cells[list_position(names, 'Data Venda')] AS data_venda,
       cells[list_position(names, 'Id Cliente')] AS id_cliente,
       cells[list_position(names, 'Id Produto')] AS id_produto,
       cells[list_position(names, 'Id Loja')] AS id_loja,
       cells[list_position(names, 'Qtd. Vendida')] AS qtd_vendida,
       cells[list_position(names, 'Qtd. Devolvida')] AS qtd_devolvida,
       cells[list_position(names, 'Preco Unitario')] AS preco_unitario
FROM export_data_lines
WHERE kind = 'vendas' AND is_record
