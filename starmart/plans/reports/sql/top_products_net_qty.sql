-- uses: product_totals
SELECT nome_produto, categoria, kept AS qtd_total, net AS receita_total
FROM product_totals
ORDER BY net DESC, sk_produto
LIMIT 10
