-- uses: delivered_products
WITH costs AS (
    SELECT sk_produto, exact_cost::DECIMAL(28, 6) AS cost
    FROM delivered_products JOIN dim_produto USING (id_produto)
    WHERE abs(exact_cost) >= 0.005
)
SELECT sk_venda, sk_produto, sk_tempo, round(cost, 2)::DECIMAL(15, 2) AS custo_unitario,
       round(qtd_liquida * cost, 2)::DECIMAL(15, 2) AS custo_total,
       round(receita_liquida - qtd_liquida * cost, 2)::DECIMAL(15, 2) AS lucro_bruto,
       f.lucro_bruto AS lucro_anterior
FROM fato_vendas f JOIN costs USING (sk_produto)
WHERE f.custo_unitario = 0
