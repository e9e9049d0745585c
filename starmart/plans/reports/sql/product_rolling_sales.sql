WITH days AS (
    SELECT sk_produto, data, sum(qtd_liquida)::BIGINT AS qtd_liquida,
           sum(receita_liquida)::DECIMAL(25, 2) AS receita_liquida
    FROM fato_vendas JOIN dim_produto USING (sk_produto) JOIN dim_tempo USING (sk_tempo)
    GROUP BY ALL
)
SELECT d.*, sum(e.receita_liquida) FILTER (d.data - e.data < 7)::DECIMAL(25, 2) AS revenue_7d,
       sum(e.receita_liquida)::DECIMAL(25, 2) AS revenue_28d
FROM days d JOIN days e ON e.sk_produto = d.sk_produto AND d.data - e.data BETWEEN 0 AND 27
GROUP BY ALL
