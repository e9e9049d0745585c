-- The extracted sales that have a readable date and three stored members.
-- uses: typed_sales
SELECT ordem, arquivo, day, sk_cliente, sk_produto, sk_loja, sk_tempo, measures.*
FROM typed_sales
JOIN dim_cliente USING (id_cliente)
JOIN dim_produto USING (id_produto)
JOIN dim_loja USING (id_loja)
WHERE day IS NOT NULL
