-- The sales fact, with any further columns of the order lines.
-- uses: order_lines, dim_products, dim_customers
SELECT order_number, product_key, customer_key, order_lines.* EXCLUDE (order_number, product_number, customer_id)
FROM order_lines LEFT JOIN dim_products USING (product_number) LEFT JOIN dim_customers USING (customer_id)
