-- uses: store_totals
SELECT nome_loja, cidade, estado, sum(gross)::DECIMAL(25, 2) AS receita_bruta,
       sum(refunds)::DECIMAL(25, 2) AS valor_devolvido,
       (round(1000000 * valor_devolvido / nullif(100 * receita_bruta, 0)) / 100)::DECIMAL(25, 2)
           AS taxa_devolucao_pct
FROM store_totals
GROUP BY nome_loja, cidade, estado
HAVING valor_devolvido > 0
ORDER BY taxa_devolucao_pct DESC NULLS FIRST, nome_loja, cidade, estado
LIMIT 10
