-- uses: basket_items
WITH RECURSIVE subsets(basket, products, set_size, last_item) AS (
    SELECT basket, item::VARCHAR, 1, item FROM basket_items
    UNION ALL
    SELECT basket, products || ',' || item, set_size + 1, item
    FROM subsets JOIN basket_items USING (basket)
    WHERE item > last_item AND set_size < 4
)
SELECT products, set_size, count(*) AS baskets
FROM subsets
WHERE set_size > 1
GROUP BY products, set_size
HAVING baskets >= 3 AND 10000 * baskets >= (SELECT max(basket) FROM basket_items)
