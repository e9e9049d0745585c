-- uses: load_customers
SELECT * FROM load_customers ANTI JOIN dim_cliente USING (sk_cliente)
