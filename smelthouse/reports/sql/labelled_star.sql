-- The wide sales table with 'n/a' for missing labels, and with the year and month of the order.
-- uses: sales_star
SELECT * REPLACE (
           coalesce(country, 'n/a') AS country, coalesce(category, 'n/a') AS category,
           coalesce(product_line, 'n/a') AS product_line, coalesce(gender, 'n/a') AS gender,
           coalesce(marital_status, 'n/a') AS marital_status
       ),
       year(order_date)::INTEGER AS order_year, date_trunc('month', order_date)::DATE AS order_month
FROM sales_star
