SELECT ['month', 'quarter', 'semester', 'year', 'total']
           [1 + bit_count(grouping(ano, semestre, trimestre, mes))] AS grain,
       ano, semestre, trimestre, mes,
       count(*) AS total_pedidos, count(DISTINCT sk_cliente) AS clientes_unicos,
       sum(receita_liquida)::DECIMAL(25, 2) AS receita_liquida,
       sum(lucro_bruto)::DECIMAL(25, 2) AS lucro_bruto
FROM fato_vendas JOIN dim_tempo USING (sk_tempo)
GROUP BY ROLLUP (ano, semestre, trimestre, mes)
HAVING total_pedidos > 0
