-- uses: delivered_stores
SELECT * FROM dim_loja
UNION ALL
SELECT (SELECT coalesce(max(sk_loja), 0) FROM dim_loja) + row_number() OVER (ORDER BY ordem),
       * EXCLUDE (ordem)
FROM delivered_stores ANTI JOIN dim_loja USING (id_loja)
