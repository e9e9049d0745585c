-- uses: month_totals
SELECT ano, mes, facts AS num_transacoes, net AS receita_total, profit AS lucro_total
FROM month_totals
ORDER BY ano DESC, mes DESC
