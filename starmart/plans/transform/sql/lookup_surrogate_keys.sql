-- uses: typed_sales
SELECT ordem, sk_cliente, sk_produto, sk_loja, coalesce(read_cost, 0) AS custo_unitario
FROM typed_sales
LEFT JOIN dim_cliente USING (id_cliente)
LEFT JOIN dim_produto USING (id_produto)
LEFT JOIN dim_loja USING (id_loja)
