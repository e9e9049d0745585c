-- uses: product_totals
SELECT categoria, sum(facts)::BIGINT AS total_vendas, sum(net)::DECIMAL(25, 2) AS receita_liquida,
       sum(cost)::DECIMAL(25, 2) AS custo_total, sum(profit)::DECIMAL(25, 2) AS lucro_bruto,
       (round(1000000 * lucro_bruto / nullif(100 * receita_liquida, 0)) / 100)::DECIMAL(25, 2)
           AS margem_pct
FROM product_totals
GROUP BY categoria
ORDER BY receita_liquida DESC, categoria
