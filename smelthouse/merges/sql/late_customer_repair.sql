-- The order lines whose customer arrives only with the feed.
-- uses: silver_sales, stable_customer_keys
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_sales, customer_key
FROM silver_sales JOIN stable_customer_keys ON customer_id = sls_cust_id
WHERE first_received_at IS NOT NULL
