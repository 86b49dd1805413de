-- The fact that a full refresh would build from the merged CRM tables, with stable customer keys and no product keys.
-- uses: merge_customers, corrected_product_versions, merge_sales, stable_customer_keys, silver_erp_locations
WITH products AS (WITH crm_prd_info AS (FROM corrected_product_versions) FROM {{dim_products}}),
customers AS (
    SELECT customer_key, customer_id, cst_marital_status AS marital_status,
           (SELECT min(cntry) FROM silver_erp_locations WHERE cid = cst_key) AS country
    FROM merge_customers JOIN stable_customer_keys ON customer_id = cst_id
)
SELECT sls_ord_num AS order_number, customer_key, sls_order_dt AS order_date, sls_ship_dt AS shipping_date,
       sls_due_dt AS due_date, sls_sales AS sales_amount, sls_quantity AS quantity, sls_price AS price,
       product_id, category_id, product_number, customer_id, marital_status, country
FROM merge_sales LEFT JOIN products ON product_number = sls_prd_key LEFT JOIN customers ON customer_id = sls_cust_id
