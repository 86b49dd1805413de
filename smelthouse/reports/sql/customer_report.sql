-- The lifetime summary of each customer.
-- uses: order_lines, dim_customers
WITH spaced AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM order_lines
)
SELECT customer_id, customer_key, country, count(DISTINCT order_number) AS order_count,
       count(DISTINCT product_number) AS product_count, coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       nullif(max(gap), 0)::INTEGER AS longest_gap_days,
       coalesce(sum(sales_amount), 0) / nullif(order_count, 0) AS mean_order_value
FROM dim_customers LEFT JOIN spaced USING (customer_id)
GROUP BY customer_id, customer_key, country
