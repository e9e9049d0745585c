SELECT sk_venda, id_cliente, genero, id_produto, nome_produto, categoria, marca,
       id_loja, cidade, estado, data, qtd_liquida, receita_liquida, lucro_bruto,
       (4 - list_count([c.sk_cliente, p.sk_produto, l.sk_loja, t.sk_tempo]))::INT
           AS missing_dimensions
FROM fato_vendas
LEFT JOIN dim_cliente c USING (sk_cliente)
LEFT JOIN dim_produto p USING (sk_produto)
LEFT JOIN dim_loja l USING (sk_loja)
LEFT JOIN dim_tempo t USING (sk_tempo)
