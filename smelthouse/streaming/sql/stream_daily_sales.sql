-- Daily revenue per country of the latest deliveries in the sales feed.
-- uses: latest_deliveries, dim_customers
SELECT sls_order_dt AS order_date, coalesce(country, 'n/a') AS country, count(*) AS line_count,
       coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount,
       count(*) FILTER (received_at::DATE - sls_order_dt > 3) AS late_lines
FROM latest_deliveries LEFT JOIN dim_customers ON customer_id = sls_cust_id
GROUP BY ALL
