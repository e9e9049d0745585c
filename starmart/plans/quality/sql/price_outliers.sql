WITH medians AS (
    SELECT sk_produto,
           list(preco_unitario ORDER BY preco_unitario)[(count(*) + 1) // 2] AS median_price
    FROM fato_vendas
    WHERE preco_unitario > 0
    GROUP BY sk_produto
)
SELECT sk_venda, sk_produto, preco_unitario, median_price,
       if(preco_unitario > median_price, 'high', 'low') AS direction
FROM fato_vendas JOIN medians USING (sk_produto)
WHERE preco_unitario > 3 * median_price OR 3 * preco_unitario < median_price
