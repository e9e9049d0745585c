-- uses: sales_with_stored_keys
SELECT * EXCLUDE (arquivo, day) FROM sales_with_stored_keys
