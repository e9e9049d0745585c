WITH years AS (
    SELECT sk_produto, ano, sum(qtd_liquida)::BIGINT AS units, sum(receita_liquida) AS revenue
    FROM fato_vendas JOIN dim_tempo USING (sk_tempo) SEMI JOIN dim_produto USING (sk_produto)
    GROUP BY ALL
), compared AS (
    SELECT *, units > 0 AND old_units > 0 AS continues
    FROM years FULL JOIN (
        SELECT sk_produto, ano + 1 AS ano, units AS old_units, revenue AS old_revenue FROM years
    ) USING (sk_produto, ano)
)
SELECT categoria, ano, coalesce(sum(old_revenue), 0)::DECIMAL(25, 2) AS previous_revenue,
       (sum(if(continues, round(100 * old_revenue * (units - old_units) / old_units), 0))
        / 100)::DECIMAL(25, 2) AS volume_effect,
       (sum(if(continues, revenue - old_revenue, 0)) - volume_effect)::DECIMAL(25, 2)
           AS price_effect,
       (coalesce(sum(revenue), 0) - previous_revenue - volume_effect - price_effect)::DECIMAL(25, 2)
           AS range_effect,
       coalesce(sum(revenue), 0)::DECIMAL(25, 2) AS receita_liquida
FROM compared JOIN dim_produto USING (sk_produto)
WHERE ano > (SELECT min(ano) FROM years) AND ano <= (SELECT max(ano) FROM years)
GROUP BY categoria, ano
