-- uses: stored_key_scan
WITH sales AS (
    SELECT unnest(['dim_cliente', 'dim_produto', 'dim_loja']) AS dimension_name,
           unnest([sk_cliente, sk_produto, sk_loja]) AS surrogate_key, data
    FROM fato_vendas JOIN dim_tempo USING (sk_tempo)
), members AS (
    SELECT dimension_name, surrogate_key, natural_id, max(data) AS last_sale,
           ((SELECT max(data) FROM sales) - max(data))::INT AS idle_days
    FROM stored_key_scan LEFT JOIN sales USING (dimension_name, surrogate_key)
    GROUP BY dimension_name, surrogate_key, natural_id
)
SELECT * FROM members WHERE idle_days IS NULL OR idle_days > 365
