WITH cells AS (
    SELECT mes, nome_dia_semana, count(DISTINCT sk_tempo) AS trading_days,
           coalesce(sum(receita_liquida), 0)::DECIMAL(25, 2) AS receita_liquida
    FROM dim_tempo LEFT JOIN fato_vendas USING (sk_tempo)
    GROUP BY ALL
)
SELECT *, (round(100 * receita_liquida / trading_days) / 100)::DECIMAL(25, 2) AS revenue_per_day,
       receita_liquida::DOUBLE / trading_days
       / (SELECT nullif(sum(receita_liquida), 0)::DOUBLE / sum(trading_days) FROM cells)
           AS season_index
FROM cells
