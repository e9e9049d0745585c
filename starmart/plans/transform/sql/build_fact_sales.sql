-- uses: typed_sales, build_dim_customer, build_dim_product, build_dim_store
SELECT ordem, sk_cliente, sk_produto, sk_loja, sk_tempo, measures.*
FROM typed_sales
JOIN build_dim_customer USING (id_cliente)
JOIN build_dim_product USING (id_produto)
JOIN build_dim_store USING (id_loja)
WHERE day IS NOT NULL
