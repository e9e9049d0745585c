-- uses: delivered_customers
SELECT * FROM dim_cliente
UNION ALL
SELECT (SELECT coalesce(max(sk_cliente), 0) FROM dim_cliente) + row_number() OVER (ORDER BY ordem),
       * EXCLUDE (ordem)
FROM delivered_customers ANTI JOIN dim_cliente USING (id_cliente)
