-- One row per order.
-- uses: order_lines, dim_customers
WITH owners AS (
    SELECT DISTINCT ON (order_number) order_number, customer_id
    FROM order_lines
    WHERE customer_id IS NOT NULL
    GROUP BY order_number, customer_id
    ORDER BY order_number, count(*) DESC, customer_id
),
orders AS (
    SELECT order_number, min(order_date) AS order_date, max(shipping_date) AS last_shipping_date,
           count(*) AS line_count, count(DISTINCT product_number) AS product_count,
           coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount,
           count(shipping_date) = count(*) AS fully_shipped
    FROM order_lines
    WHERE order_number IS NOT NULL
    GROUP BY order_number
)
SELECT order_number, customer_id, customer_key, orders.* EXCLUDE (order_number)
FROM orders LEFT JOIN owners USING (order_number) LEFT JOIN dim_customers USING (customer_id)
