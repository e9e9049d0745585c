-- uses: typed_sales, load_customers, load_products, load_stores
SELECT (SELECT coalesce(max(sk_venda), 0) FROM fato_vendas)
       + row_number() OVER (ORDER BY ordem) AS sk_venda,
       sk_cliente, sk_produto, sk_loja, sk_tempo, measures.*
FROM typed_sales
JOIN load_customers USING (id_cliente)
JOIN load_products USING (id_produto)
JOIN load_stores USING (id_loja)
WHERE day IS NOT NULL
