-- uses: delivered_products, load_products
SELECT l.sk_produto, d.* EXCLUDE (ordem, exact_cost),
       CASE WHEN s.sk_produto IS NULL THEN 'inserted'
            WHEN (d.nome_produto, d.categoria, d.marca, d.preco_unitario, d.custo_unitario)
                 IS DISTINCT FROM
                 (s.nome_produto, s.categoria, s.marca, s.preco_unitario, s.custo_unitario)
            THEN 'updated'
            ELSE 'unchanged' END AS action
FROM delivered_products d
JOIN load_products l ON l.id_produto = d.id_produto
LEFT JOIN dim_produto s ON s.id_produto = d.id_produto
UNION ALL
SELECT *, 'absent' FROM dim_produto ANTI JOIN delivered_products USING (id_produto)
