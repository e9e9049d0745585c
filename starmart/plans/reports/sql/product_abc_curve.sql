-- uses: product_totals
SELECT id_produto, net AS receita_total, revenue_rank,
       if(net > 0, round(1000000 * so_far / nullif(100 * base, 0)) / 100, NULL)::DECIMAL(25, 2)
           AS cumulative_pct,
       CASE WHEN net > 0 AND so_far - net < 0.80 * base THEN 'A'
            WHEN net > 0 AND so_far - net < 0.95 * base THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER best_first AS revenue_rank, sum(net) OVER best_first AS so_far,
           sum(greatest(net, 0)) OVER () AS base
    FROM product_totals
    WINDOW best_first AS (ORDER BY net DESC, id_produto)
)
