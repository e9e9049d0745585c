SELECT sk_loja, nome_loja, cidade, estado, pais, count(*) AS facts, sum(receita_bruta) AS gross,
       sum(valor_devolvido) AS refunds, sum(receita_liquida) AS net
FROM fato_vendas JOIN dim_loja USING (sk_loja)
GROUP BY ALL
