-- uses: customer_sales
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY receita_liquida) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT sk_cliente, (max(max(data)) OVER () - max(data))::INT AS recency_days,
           count(DISTINCT data) AS purchase_days,
           sum(receita_liquida)::DECIMAL(25, 2) AS receita_liquida
    FROM customer_sales
    GROUP BY sk_cliente
)
