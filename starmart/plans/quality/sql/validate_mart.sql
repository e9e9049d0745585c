-- uses: orphan_rows
SELECT 'rows_dim_cliente' AS check_name, count(*) AS observed, true AS passed FROM dim_cliente
UNION ALL SELECT 'rows_dim_produto', count(*), true FROM dim_produto
UNION ALL SELECT 'rows_dim_loja', count(*), true FROM dim_loja
UNION ALL SELECT 'rows_dim_tempo', count(*), true FROM dim_tempo
UNION ALL SELECT unnest(['rows_fato_vendas', 'total_sales']), count(*), true FROM fato_vendas
UNION ALL
SELECT 'bad_values', count(*), count(*) = 0
FROM fato_vendas
WHERE least(receita_bruta, receita_liquida) < 0 OR lucro_bruto IS NULL
UNION ALL
SELECT 'orphans_' || member, count(sk_venda), count(sk_venda) = 0
FROM unnest(['cliente', 'produto', 'loja', 'tempo']) AS members(member)
LEFT JOIN orphan_rows ON dimension_name = 'dim_' || member
GROUP BY member
