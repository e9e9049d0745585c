-- uses: basket_items
WITH items AS (SELECT *, count(*) OVER (PARTITION BY item) AS baskets FROM basket_items)
SELECT a.item AS sk_produto,
       row_number() OVER (PARTITION BY a.item ORDER BY count(*) DESC, b.item)::INT
           AS companion_rank,
       b.item AS companion, count(*) AS shared_baskets, count(*) / a.baskets AS confidence,
       count(*) / a.baskets / (b.baskets / (SELECT max(basket) FROM items)) AS lift
FROM items a JOIN items b ON a.basket = b.basket AND a.item <> b.item
GROUP BY a.item, a.baskets, b.item, b.baskets
HAVING shared_baskets >= 2
QUALIFY companion_rank <= 5
