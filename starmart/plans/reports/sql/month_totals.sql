-- Ratios in the reports multiply up to hundredths before they divide. An exact half is then exact
-- as a double too, and goes away from zero.
SELECT ano, mes, count(*) AS facts, count(DISTINCT sk_cliente) AS customers,
       sum(qtd_vendida)::BIGINT AS sold, sum(qtd_devolvida)::BIGINT AS returned,
       sum(receita_bruta)::DECIMAL(25, 2) AS gross, sum(valor_devolvido)::DECIMAL(25, 2) AS refunds,
       sum(receita_liquida)::DECIMAL(25, 2) AS net, sum(lucro_bruto)::DECIMAL(25, 2) AS profit,
       (round(1000000 * profit / nullif(100 * net, 0)) / 100)::DECIMAL(25, 2) AS margin
FROM fato_vendas JOIN dim_tempo USING (sk_tempo)
GROUP BY ano, mes
