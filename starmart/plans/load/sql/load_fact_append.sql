-- uses: sales_with_stored_keys
SELECT (SELECT coalesce(max(sk_venda), 0) FROM fato_vendas)
       + row_number() OVER (ORDER BY ordem) AS sk_venda,
       * EXCLUDE (ordem, arquivo, day)
FROM sales_with_stored_keys
