SELECT sk_cliente, sk_produto, genero, data_nascimento, data, qtd_vendida, receita_liquida
FROM fato_vendas JOIN dim_cliente USING (sk_cliente) JOIN dim_tempo USING (sk_tempo)
