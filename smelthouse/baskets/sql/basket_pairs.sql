-- The pairs of products that share three orders or more, by brute force.
-- uses: order_contents
WITH items AS (SELECT *, count(*) OVER (PARTITION BY product) AS orders FROM order_contents)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_orders, a.orders AS orders_a,
       b.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT basket) FROM order_contents) / (a.orders * b.orders) AS lift
FROM items AS a JOIN items AS b ON a.basket = b.basket AND a.product < b.product
GROUP BY a.product, b.product, a.orders, b.orders
HAVING count(*) >= 3
