-- uses: sales_with_stored_keys
SELECT arquivo, count(*) AS fact_rows, sum(qtd_liquida)::BIGINT AS qtd_liquida,
       sum(receita_liquida)::DECIMAL(25, 2) AS receita_liquida,
       sum(lucro_bruto)::DECIMAL(25, 2) AS lucro_bruto
FROM sales_with_stored_keys
GROUP BY ALL
