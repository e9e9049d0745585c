WITH active AS (
    SELECT sk_loja, data AS since, lead(data) OVER (PARTITION BY sk_loja ORDER BY data) AS until
    FROM fato_vendas JOIN dim_loja USING (sk_loja) JOIN dim_tempo USING (sk_tempo)
    GROUP BY sk_loja, data
)
SELECT sk_loja, min(data) AS gap_start, max(data) AS gap_end, count(DISTINCT data) AS trading_days
FROM active JOIN dim_tempo ON data > since AND data < until
GROUP BY sk_loja, since
