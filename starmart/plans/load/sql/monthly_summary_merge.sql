-- uses: sales_with_stored_keys
SELECT ano, mes, sk_loja, count(*) AS total_pedidos,
       sum(receita_liquida)::DECIMAL(25, 2) AS receita_liquida,
       count(*) FILTER (added) AS added_rows
FROM (
    SELECT ano, mes, sk_loja, receita_liquida, false AS added
    FROM fato_vendas JOIN dim_tempo USING (sk_tempo) JOIN dim_loja USING (sk_loja)
    UNION ALL
    SELECT year(day)::INT, month(day)::INT, sk_loja, receita_liquida, true
    FROM sales_with_stored_keys
)
GROUP BY ALL
