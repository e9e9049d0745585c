-- uses: load_products, load_stores, load_calendar, append_load
WITH facts AS (
    FROM (FROM fato_vendas UNION ALL FROM append_load) JOIN load_calendar USING (sk_tempo)
    WHERE data BETWEEN DATE '2021-11-15' AND DATE '2022-11-14'
), labelled(report, label, revenue, profit) AS (
    SELECT 'month', strftime(data, '%Y-%m'), receita_liquida, lucro_bruto FROM facts
    UNION ALL
    SELECT 'category', categoria, receita_liquida, lucro_bruto
    FROM facts JOIN load_products USING (sk_produto)
    UNION ALL
    SELECT 'state', estado, receita_liquida, lucro_bruto FROM facts JOIN load_stores USING (sk_loja)
)
SELECT report, label, count(*) AS total_pedidos, sum(revenue)::DECIMAL(25, 2) AS receita_liquida,
       sum(profit)::DECIMAL(25, 2) AS lucro_bruto
FROM labelled
GROUP BY ALL
