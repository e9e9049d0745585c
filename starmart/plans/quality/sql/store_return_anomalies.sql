SELECT sk_loja, count(*) AS fact_rows, count(*) FILTER (qtd_devolvida > 0) AS return_rows,
       sum(p) AS expected_returns,
       (return_rows - expected_returns) / nullif(sqrt(sum(p * (1 - p))), 0) AS z_score
FROM (
    SELECT sk_loja, qtd_devolvida, avg((qtd_devolvida > 0)::INT) OVER (PARTITION BY categoria) AS p
    FROM fato_vendas JOIN dim_loja USING (sk_loja) JOIN dim_produto USING (sk_produto)
)
GROUP BY sk_loja
