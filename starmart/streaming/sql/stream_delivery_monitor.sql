-- uses: typed_sales
SELECT arquivo, count(*) AS records,
       count(*) FILTER (day IS NULL) AS bad_dates,
       count(*) FILTER (list_count([id_cliente, id_produto, id_loja]) < 3) AS bad_ids,
       count(*) FILTER (read_price IS NULL) AS bad_prices,
       count(*) FILTER (step_back > 0) AS backward_steps,
       greatest(max(step_back), 0)::INT AS max_step_days
FROM (
    SELECT *, lag(day IGNORE NULLS) OVER (PARTITION BY arquivo ORDER BY ordem) - day AS step_back
    FROM typed_sales
)
GROUP BY ALL
