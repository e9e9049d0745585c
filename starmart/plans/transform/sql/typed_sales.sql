-- Every extracted sale with its cells typed, and its measures as a load would store them.
-- uses: cell_values, delivered_products
WITH typed AS (
    SELECT r.ordem, arquivo, d.day, c.id AS id_cliente, p.id AS id_produto, l.id AS id_loja,
           s.quantity AS read_sold, b.quantity AS read_returned, a.amount AS read_price,
           exact_cost AS read_cost,
           coalesce(read_sold, 0) AS sold, coalesce(read_returned, 0) AS returned,
           coalesce(read_price, 0) AS price, coalesce(read_cost, 0) AS cost
    FROM raw_vendas r
    LEFT JOIN cell_values d ON d.cell = r.data_venda
    LEFT JOIN cell_values c ON c.cell = r.id_cliente
    LEFT JOIN cell_values p ON p.cell = r.id_produto
    LEFT JOIN cell_values l ON l.cell = r.id_loja
    LEFT JOIN cell_values s ON s.cell = r.qtd_vendida
    LEFT JOIN cell_values b ON b.cell = r.qtd_devolvida
    LEFT JOIN cell_values a ON a.cell = r.preco_unitario
    LEFT JOIN delivered_products m ON m.id_produto = p.id
)
SELECT * EXCLUDE (sold, returned, price, cost),
       strftime(day, '%Y%m%d')::BIGINT AS sk_tempo,
       {
           qtd_vendida: sold,
           qtd_devolvida: returned,
           qtd_liquida: sold - returned,
           preco_unitario: round(price, 2)::DECIMAL(15, 2),
           custo_unitario: round(cost, 2)::DECIMAL(15, 2),
           receita_bruta: round(sold * price, 2)::DECIMAL(15, 2),
           valor_devolvido: round(returned * price, 2)::DECIMAL(15, 2),
           receita_liquida: round(sold * price - returned * price, 2)::DECIMAL(15, 2),
           custo_total: round((sold - returned) * cost, 2)::DECIMAL(15, 2),
           lucro_bruto: round((sold - returned) * (price - cost), 2)::DECIMAL(15, 2)
       } AS measures
FROM typed
