-- uses: delivered_stores
SELECT row_number() OVER (ORDER BY ordem) AS sk_loja, * EXCLUDE (ordem) FROM delivered_stores
