-- uses: orphan_rows
SELECT 'fact_volume' AS check_name, count(*) AS observed, count(*) >= 1145000 AS passed
FROM fato_vendas
UNION ALL SELECT 'null_keys', count(DISTINCT sk_venda), count(*) = 0
FROM orphan_rows WHERE missing_key IS NULL
UNION ALL SELECT 'negative_price_or_quantity', count(*), count(*) = 0
FROM fato_vendas WHERE least(preco_unitario, qtd_vendida) < 0
UNION ALL SELECT 'any_orphan', count(DISTINCT sk_venda), count(*) = 0
FROM orphan_rows
