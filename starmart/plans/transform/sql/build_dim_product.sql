-- uses: delivered_products
SELECT row_number() OVER (ORDER BY ordem) AS sk_produto, * EXCLUDE (ordem, exact_cost)
FROM delivered_products
