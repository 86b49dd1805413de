-- The fact with the attributes of both dimensions.
-- uses: fact_sales
SELECT order_number, order_date, shipping_date, due_date, sales_amount, quantity, price,
       customer_id, gender, marital_status, birth_date, country,
       product_number, category, subcategory, product_line, cost
FROM fact_sales LEFT JOIN dim_customers USING (customer_key) LEFT JOIN dim_products USING (product_key)
