-- uses: typed_sales, delivered_customers, delivered_products, delivered_stores
WITH uses(column_name, natural_id, day, revenue) AS (
    SELECT 'id_cliente', id_cliente, day, measures.receita_liquida
    FROM typed_sales ANTI JOIN delivered_customers USING (id_cliente)
    UNION ALL SELECT 'id_produto', id_produto, day, measures.receita_liquida
    FROM typed_sales ANTI JOIN delivered_products USING (id_produto)
    UNION ALL SELECT 'id_loja', id_loja, day, measures.receita_liquida
    FROM typed_sales ANTI JOIN delivered_stores USING (id_loja)
)
SELECT column_name, natural_id, count(*) AS records, min(day) AS first_sale, max(day) AS last_sale,
       sum(revenue)::DECIMAL(25, 2) AS receita_liquida
FROM uses
WHERE natural_id IS NOT NULL
GROUP BY ALL
