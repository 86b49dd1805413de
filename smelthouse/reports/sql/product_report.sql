-- Sales and class of each current product.
-- uses: order_lines, dim_products
WITH sold AS (
    SELECT product_key, product_number, coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount,
           count(DISTINCT order_number) AS order_count, count(DISTINCT customer_id) AS customer_count
    FROM dim_products LEFT JOIN order_lines USING (product_number)
    GROUP BY ALL
),
earning AS (
    SELECT product_key, sum(sales_amount) OVER (ORDER BY sales_amount DESC, product_key) AS so_far,
           sum(sales_amount) OVER () AS revenue
    FROM sold
    WHERE sales_amount > 0
)
SELECT sold.*, so_far / revenue AS cumulative_share,
       CASE WHEN (so_far - sales_amount) * 100 < revenue * 80 THEN 'A'
            WHEN (so_far - sales_amount) * 100 < revenue * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM sold LEFT JOIN earning USING (product_key)
