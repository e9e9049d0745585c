-- uses: store_totals
SELECT estado, count(*) AS total_lojas_ativas, sum(facts)::BIGINT AS total_pedidos,
       sum(net)::DECIMAL(25, 2) AS receita_liquida,
       (round(100 * receita_liquida / total_pedidos) / 100)::DECIMAL(25, 2) AS ticket_medio_pedido
FROM store_totals
GROUP BY estado
ORDER BY receita_liquida DESC, estado
