-- uses: customer_sales
SELECT genero, if(data >= data_nascimento, age // 10 * 10, NULL)::INT AS age_decade,
       count(DISTINCT sk_cliente) AS clientes_unicos, count(*) AS total_pedidos,
       sum(receita_liquida)::DECIMAL(25, 2) AS receita_liquida,
       (round(100 * sum(receita_liquida) / count(*)) / 100)::DECIMAL(25, 2) AS ticket_medio
FROM (
    SELECT *, year(data) - year(data_nascimento)
              - (strftime(data, '%m%d') < strftime(data_nascimento, '%m%d'))::INT AS age
    FROM customer_sales
)
GROUP BY genero, age_decade
