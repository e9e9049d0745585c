-- uses: month_totals
SELECT ano, sum(facts)::BIGINT AS total_vendas, sum(sold)::BIGINT AS itens_vendidos,
       sum(returned)::BIGINT AS itens_devolvidos, sum(gross)::DECIMAL(25, 2) AS receita_bruta,
       sum(net)::DECIMAL(25, 2) AS receita_liquida, sum(profit)::DECIMAL(25, 2) AS lucro_bruto
FROM month_totals
GROUP BY ano
ORDER BY ano
