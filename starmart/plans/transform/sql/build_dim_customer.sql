-- uses: delivered_customers
SELECT row_number() OVER (ORDER BY ordem) AS sk_cliente, * EXCLUDE (ordem) FROM delivered_customers
