-- The fact with its keys, and with the main attributes of the rows that they name.
-- uses: fact_sales
SELECT fact_sales.*, product_number, category, customer_id, gender, birth_date, country
FROM fact_sales LEFT JOIN dim_products USING (product_key) LEFT JOIN dim_customers USING (customer_key)
