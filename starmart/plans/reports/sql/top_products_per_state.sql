SELECT estado, ano,
       row_number() OVER (PARTITION BY estado, ano
                          ORDER BY sum(receita_liquida) DESC, id_produto)::INT AS revenue_rank,
       id_produto, nome_produto, sum(qtd_liquida)::BIGINT AS qtd_total,
       sum(receita_liquida)::DECIMAL(25, 2) AS receita_total
FROM fato_vendas
JOIN dim_produto USING (sk_produto) JOIN dim_loja USING (sk_loja) JOIN dim_tempo USING (sk_tempo)
GROUP BY estado, ano, id_produto, nome_produto
QUALIFY revenue_rank <= 10
