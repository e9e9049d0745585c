SELECT sk_venda, 'dim_cliente' AS dimension_name, sk_cliente AS missing_key, receita_liquida
FROM fato_vendas ANTI JOIN dim_cliente USING (sk_cliente)
UNION ALL SELECT sk_venda, 'dim_produto', sk_produto, receita_liquida
FROM fato_vendas ANTI JOIN dim_produto USING (sk_produto)
UNION ALL SELECT sk_venda, 'dim_loja', sk_loja, receita_liquida
FROM fato_vendas ANTI JOIN dim_loja USING (sk_loja)
UNION ALL SELECT sk_venda, 'dim_tempo', sk_tempo, receita_liquida
FROM fato_vendas ANTI JOIN dim_tempo USING (sk_tempo)
