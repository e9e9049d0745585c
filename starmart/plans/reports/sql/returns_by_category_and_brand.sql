SELECT ['category_brand', 'category', 'brand', 'total'][1 + grouping(categoria, marca)] AS grain,
       categoria, marca,
       sum(qtd_vendida)::BIGINT AS itens_vendidos, sum(qtd_devolvida)::BIGINT AS itens_devolvidos,
       sum(receita_bruta)::DECIMAL(25, 2) AS receita_bruta,
       sum(valor_devolvido)::DECIMAL(25, 2) AS valor_devolvido,
       (round(1000000 * sum(valor_devolvido) / nullif(100 * sum(receita_bruta), 0))
        / 100)::DECIMAL(25, 2) AS taxa_devolucao_pct
FROM fato_vendas JOIN dim_produto USING (sk_produto)
GROUP BY CUBE (categoria, marca)
HAVING count(*) > 0
