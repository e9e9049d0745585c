SELECT categoria, count(*) AS fact_rows, count(DISTINCT sk_produto) AS product_count,
       sum(x * y) / sum(x * x) AS elasticity
FROM (
    SELECT sk_produto, ln(preco_unitario) - avg(ln(preco_unitario)) OVER product AS x,
           ln(qtd_vendida) - avg(ln(qtd_vendida)) OVER product AS y
    FROM fato_vendas
    WHERE qtd_vendida > 0 AND preco_unitario > 0
    WINDOW product AS (PARTITION BY sk_produto)
    QUALIFY count(DISTINCT preco_unitario) OVER product > 1
)
JOIN dim_produto USING (sk_produto)
GROUP BY categoria
