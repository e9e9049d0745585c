SELECT first_sk_venda, last_sk_venda, copies, sk_tempo,
       (receita_liquida * (copies - 1))::DECIMAL(25, 2) AS excess_revenue
FROM (
    SELECT * EXCLUDE (sk_venda), min(sk_venda) AS first_sk_venda, max(sk_venda) AS last_sk_venda,
           count(*) AS copies
    FROM fato_vendas
    GROUP BY ALL
)
WHERE copies > 1
