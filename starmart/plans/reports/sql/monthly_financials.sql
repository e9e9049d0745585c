-- uses: month_totals
SELECT ano, mes, facts AS total_pedidos, sold AS volume_pecas, gross AS receita_bruta,
       refunds AS total_devolucoes, net AS receita_liquida, profit AS lucro_bruto,
       margin AS margem_lucro_pct
FROM month_totals
ORDER BY ano, mes
