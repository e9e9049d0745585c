SELECT * FROM dim_cliente ORDER BY sk_cliente
