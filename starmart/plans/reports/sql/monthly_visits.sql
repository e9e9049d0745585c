SELECT ano, mes, count(*) AS visits, sum(lines)::BIGINT AS fact_rows,
       sum(spent)::DECIMAL(25, 2) AS receita_liquida,
       (round(100 * fact_rows / visits) / 100)::DECIMAL(25, 2) AS lines_per_visit,
       (round(100 * receita_liquida / visits) / 100)::DECIMAL(25, 2) AS revenue_per_visit
FROM (
    SELECT sk_tempo, count(*) AS lines, sum(receita_liquida) AS spent
    FROM fato_vendas
    WHERE sk_cliente IS NOT NULL AND sk_loja IS NOT NULL
    GROUP BY sk_cliente, sk_loja, sk_tempo
)
JOIN dim_tempo USING (sk_tempo)
GROUP BY ano, mes
ORDER BY ano, mes
