-- uses: cell_values
SELECT ordem, i.id AS id_produto, coalesce(nome_produto, 'Não Informado') AS nome_produto,
       categoria, marca,
       round(p.amount, 2)::DECIMAL(15, 2) AS preco_unitario,
       round(c.amount, 2)::DECIMAL(15, 2) AS custo_unitario,
       c.amount AS exact_cost
FROM raw_produtos r
JOIN cell_values i ON i.cell = r.id_produto AND i.id IS NOT NULL
LEFT JOIN cell_values p ON p.cell = r.preco_unit
LEFT JOIN cell_values c ON c.cell = r.custo_unit
QUALIFY ordem = min(ordem) OVER (PARTITION BY i.id)
