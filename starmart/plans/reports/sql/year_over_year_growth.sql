WITH months AS (
    SELECT categoria, ano, mes, sum(receita_liquida)::DECIMAL(25, 2) AS receita_mes
    FROM fato_vendas JOIN dim_produto USING (sk_produto) JOIN dim_tempo USING (sk_tempo)
    GROUP BY ALL
)
SELECT m.*, e.receita_mes AS receita_ano_anterior,
       (round(1000000 * (m.receita_mes - e.receita_mes) / nullif(100 * e.receita_mes, 0))
        / 100)::DECIMAL(25, 2) AS crescimento_pct
FROM months m
LEFT JOIN months e
    ON e.categoria IS NOT DISTINCT FROM m.categoria AND e.ano = m.ano - 1 AND e.mes = m.mes
