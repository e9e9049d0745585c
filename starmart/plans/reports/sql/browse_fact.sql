SELECT * EXCLUDE (preco_unitario, custo_unitario, receita_bruta, valor_devolvido)
FROM fato_vendas
ORDER BY sk_venda
LIMIT 10
