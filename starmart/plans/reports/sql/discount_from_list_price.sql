SELECT id_produto, count(*) AS fact_rows,
       sum(qtd_vendida::BIGINT * p.preco_unitario)::DECIMAL(25, 2) AS list_value,
       sum(qtd_vendida::BIGINT * (p.preco_unitario - f.preco_unitario))::DECIMAL(25, 2)
           AS discount_value,
       (round(1000000 * discount_value / (100 * list_value)) / 100)::DECIMAL(25, 2) AS discount_pct,
       count(*) FILTER (f.preco_unitario < f.custo_unitario) AS below_cost_rows
FROM fato_vendas f JOIN dim_produto p USING (sk_produto)
WHERE qtd_vendida > 0 AND f.preco_unitario > 0 AND p.preco_unitario > 0
GROUP BY id_produto
