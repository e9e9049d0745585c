-- uses: typed_sales, delivered_customers, delivered_products, delivered_stores
SELECT s.ordem, arquivo, day IS NULL AS bad_date, c.ordem IS NULL AS unknown_customer,
       p.ordem IS NULL AS unknown_product, l.ordem IS NULL AS unknown_store
FROM typed_sales s
LEFT JOIN delivered_customers c USING (id_cliente)
LEFT JOIN delivered_products p USING (id_produto)
LEFT JOIN delivered_stores l USING (id_loja)
WHERE bad_date OR unknown_customer OR unknown_product OR unknown_store
