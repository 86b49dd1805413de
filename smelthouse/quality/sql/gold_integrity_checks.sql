-- The checks of the star schema.
-- uses: fact_sales
WITH judged(check_name, fails) AS (
    SELECT 'customer_number_repeated', count(customer_number) OVER (PARTITION BY customer_number) > 1
    FROM dim_customers
    UNION ALL
    SELECT 'product_number_repeated', count(product_number) OVER (PARTITION BY product_number) > 1
    FROM dim_products
    UNION ALL SELECT 'category_missing', category IS NULL FROM dim_products
    UNION ALL SELECT 'product_missing', product_key IS NULL FROM fact_sales
    UNION ALL SELECT 'customer_missing', customer_key IS NULL FROM fact_sales
    UNION ALL SELECT 'order_date_missing', order_date IS NULL FROM fact_sales
    UNION ALL SELECT 'shipped_before_order', shipping_date < order_date FROM fact_sales
    UNION ALL SELECT 'amount_mismatch', abs(sales_amount - quantity * price::DECIMAL(38, 4)) > 0.01 FROM fact_sales
),
names(check_name) AS (
    SELECT unnest(['customer_number_repeated', 'product_number_repeated', 'category_missing', 'product_missing',
                   'customer_missing', 'order_date_missing', 'shipped_before_order', 'amount_mismatch'])
)
SELECT names.check_name, count(judged.check_name) AS checked_rows, count(*) FILTER (fails) AS failed_rows,
       failed_rows * 20 <= checked_rows AS passed
FROM names LEFT JOIN judged ON judged.check_name = names.check_name
GROUP BY names.check_name
