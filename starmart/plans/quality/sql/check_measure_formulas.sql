WITH comparisons(sk_venda, measure, stored, expected, allowed) AS (
    SELECT sk_venda, 'qtd_liquida', qtd_liquida, qtd_vendida::BIGINT - qtd_devolvida, 0
    FROM fato_vendas
    UNION ALL SELECT sk_venda, 'receita_bruta', receita_bruta, qtd_vendida::BIGINT * preco_unitario,
                     0.005 * (1 + abs(qtd_vendida::BIGINT)) FROM fato_vendas
    UNION ALL SELECT sk_venda, 'valor_devolvido', valor_devolvido,
                     qtd_devolvida::BIGINT * preco_unitario,
                     0.005 * (1 + abs(qtd_devolvida::BIGINT)) FROM fato_vendas
    UNION ALL SELECT sk_venda, 'custo_total', custo_total, qtd_liquida::BIGINT * custo_unitario,
                     0.005 * (1 + abs(qtd_liquida::BIGINT)) FROM fato_vendas
    UNION ALL SELECT sk_venda, 'receita_liquida', receita_liquida, receita_bruta - valor_devolvido,
                     0.01 FROM fato_vendas
    UNION ALL SELECT sk_venda, 'lucro_bruto', lucro_bruto, receita_liquida - custo_total,
                     0.01 FROM fato_vendas
)
SELECT sk_venda, measure, stored::DECIMAL(25, 2) AS stored_value,
       expected::DECIMAL(25, 2) AS expected_value
FROM comparisons
WHERE stored IS NULL OR abs(stored - expected) > allowed
