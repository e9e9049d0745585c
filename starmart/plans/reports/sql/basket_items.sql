SELECT DISTINCT dense_rank() OVER (ORDER BY sk_cliente, sk_loja, sk_tempo) AS basket,
       sk_produto AS item
FROM fato_vendas
WHERE qtd_vendida > 0 AND list_count([sk_cliente, sk_loja, sk_tempo, sk_produto]) = 4
