-- uses: customer_sales
SELECT categoria, count(DISTINCT sk_cliente) AS repeat_customers, count(*) AS interval_count,
       avg(days) AS mean_days,
       list(days ORDER BY days)[(count(*) + 1) // 2]::INT AS median_days,
       list(days ORDER BY days)[(9 * count(*) + 9) // 10]::INT AS p90_days
FROM (
    SELECT categoria, sk_cliente,
           data - lag(data) OVER (PARTITION BY categoria, sk_cliente ORDER BY data) AS days
    FROM customer_sales JOIN dim_produto USING (sk_produto)
    WHERE qtd_vendida > 0
)
WHERE days > 0
GROUP BY categoria
