SELECT sk_produto, id_produto, nome_produto, categoria, count(*) AS facts,
       sum(qtd_vendida)::BIGINT AS sold, sum(qtd_liquida)::BIGINT AS kept,
       sum(receita_liquida)::DECIMAL(25, 2) AS net, sum(custo_total) AS cost,
       sum(lucro_bruto)::DECIMAL(25, 2) AS profit
FROM fato_vendas JOIN dim_produto USING (sk_produto)
GROUP BY ALL
