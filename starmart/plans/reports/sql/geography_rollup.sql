-- uses: store_totals
WITH places AS (
    SELECT 3 - bit_count(grouping(pais, estado, cidade)) AS depth, pais, estado, cidade,
           count(*) AS total_lojas_ativas, sum(facts)::BIGINT AS total_pedidos,
           sum(net)::DECIMAL(25, 2) AS receita_liquida
    FROM store_totals
    GROUP BY ROLLUP (pais, estado, cidade)
    HAVING count(*) > 0
)
SELECT ['total', 'country', 'state', 'city'][1 + p.depth] AS grain, p.* EXCLUDE (depth),
       (round(1000000 * p.receita_liquida / nullif(100 * up.receita_liquida, 0))
        / 100)::DECIMAL(25, 2) AS share_of_parent_pct
FROM places p
LEFT JOIN places up ON up.depth = p.depth - 1
    AND [up.pais, up.estado][:up.depth] IS NOT DISTINCT FROM [p.pais, p.estado][:up.depth]
