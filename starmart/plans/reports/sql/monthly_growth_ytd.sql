-- uses: month_totals
SELECT ano, mes, facts AS total_pedidos, customers AS clientes_unicos, net AS receita_mes,
       profit AS lucro_mes, previous AS receita_mes_anterior,
       (round(1000000 * (net - previous) / nullif(100 * previous, 0)) / 100)::DECIMAL(25, 2)
           AS crescimento_mom_pct,
       (net + coalesce(so_far, 0))::DECIMAL(25, 2) AS receita_acumulada_ano,
       margin AS margem_lucro_pct
FROM month_totals m, LATERAL (
    SELECT arg_max(e.net, e.mes) AS previous, sum(e.net) AS so_far
    FROM month_totals e
    WHERE e.ano = m.ano AND e.mes < m.mes
)
ORDER BY ano, mes
