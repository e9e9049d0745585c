-- uses: delivered_products
SELECT * FROM dim_produto
UNION ALL
SELECT (SELECT coalesce(max(sk_produto), 0) FROM dim_produto) + row_number() OVER (ORDER BY ordem),
       * EXCLUDE (ordem, exact_cost)
FROM delivered_products ANTI JOIN dim_produto USING (id_produto)
