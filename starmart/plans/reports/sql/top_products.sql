-- uses: product_totals
SELECT id_produto AS codigo_produto, nome_produto, categoria, sold AS quantidade_total,
       net AS receita_total, profit AS lucro_total
FROM product_totals
ORDER BY net DESC, id_produto
LIMIT 10
