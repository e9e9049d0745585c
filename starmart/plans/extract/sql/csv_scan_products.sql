-- uses: export_data_lines
SELECT ordem, arquivo,
       cells[list_position(names, 'Id Produto')] AS id_produto,
       cells[list_position(names, 'Nome Produto')] AS nome_produto,
       cells[list_position(names, 'Categoria')] AS categoria,
       cells[list_position(names, 'Marca')] AS marca,
       cells[list_position(names, 'Preço Unit.')] AS preco_unit,
       cells[list_position(names, 'Custo Unit.')] AS custo_unit
FROM export_data_lines
WHERE kind = 'produtos' AND is_record
