-- uses: fato_vendas = build_fact_sales, dim_tempo = build_dim_calendar, monthly_financials
SELECT * FROM monthly_financials ORDER BY ano, mes
