-- The frequent sets of two to four products, each found by adding a later product to a frequent set.
-- uses: order_contents
WITH RECURSIVE needed AS (SELECT greatest(5, count(DISTINCT basket) / 5000) FROM order_contents),
found(basket, members, order_count) AS (
    SELECT basket, [product], count(*) OVER (PARTITION BY product) AS orders
    FROM order_contents
    QUALIFY orders >= (FROM needed)
    UNION ALL
    SELECT basket, list_append(members, product), count(*) OVER (PARTITION BY members, product) AS orders
    FROM found JOIN order_contents USING (basket)
    WHERE product > members[-1] AND len(members) < 4
    QUALIFY orders >= (FROM needed)
)
SELECT DISTINCT members[1] AS product_1, members[2] AS product_2, members[3] AS product_3, members[4] AS product_4,
       len(members)::INTEGER AS bundle_size, order_count
FROM found
WHERE len(members) > 1
