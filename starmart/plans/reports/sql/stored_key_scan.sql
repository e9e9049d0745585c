SELECT 'dim_cliente' AS dimension_name, sk_cliente AS surrogate_key, id_cliente AS natural_id
FROM dim_cliente
UNION ALL SELECT 'dim_produto', sk_produto, id_produto FROM dim_produto
UNION ALL SELECT 'dim_loja', sk_loja, id_loja FROM dim_loja
