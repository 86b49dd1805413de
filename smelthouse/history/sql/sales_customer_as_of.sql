-- Each order line with the customer version whose period holds the order date.
-- uses: silver_sales, customer_history
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_sales,
       version_no, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr
FROM silver_sales
LEFT JOIN customer_history
    ON cst_id = sls_cust_id AND sls_order_dt BETWEEN valid_from AND coalesce(valid_to, DATE '9999-12-31')
