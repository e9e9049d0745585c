SELECT sk_tempo // 10000 AS ano, count(*) AS fact_rows,
       min(sk_tempo) AS first_sk_tempo, max(sk_tempo) AS last_sk_tempo,
       sum(receita_liquida)::DECIMAL(25, 2) AS receita_liquida
FROM fato_vendas
GROUP BY ALL
