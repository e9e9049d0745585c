-- uses: customer_sales
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT sk_cliente, date_trunc('month', min(data))::DATE AS cohort_month
          FROM customer_sales GROUP BY sk_cliente)
)
SELECT cohort_month, date_diff('month', cohort_month, data)::INT AS months_since, cohort_size,
       count(DISTINCT sk_cliente) AS active_customers,
       sum(receita_liquida)::DECIMAL(25, 2) AS receita_liquida,
       (round(10000 * active_customers / cohort_size) / 100)::DECIMAL(25, 2) AS retention_pct
FROM customer_sales JOIN cohorts USING (sk_cliente)
GROUP BY cohort_month, months_since, cohort_size
