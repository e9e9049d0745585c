-- uses: typed_sales, build_fact_sales
SELECT arquivo, count(*) AS raw_rows, count(f.ordem) AS kept_rows,
       count(*) - count(f.ordem) AS rejected_rows,
       count(f.ordem) FILTER (read_sold IS NULL) AS zeroed_sold,
       count(f.ordem) FILTER (read_returned IS NULL) AS zeroed_returned,
       count(f.ordem) FILTER (read_price IS NULL) AS zeroed_price,
       count(f.ordem) FILTER (read_cost IS NULL) AS zeroed_cost
FROM typed_sales LEFT JOIN build_fact_sales f USING (ordem)
GROUP BY ALL
