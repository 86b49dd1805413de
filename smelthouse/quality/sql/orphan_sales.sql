-- The keys that order lines name but the dimensions lack.
-- uses: silver_sales, silver_products
WITH orphans AS (
    SELECT 'product' AS dimension_name, sls_prd_key AS missing_key, *
    FROM silver_sales ANTI JOIN silver_products ON prd_key = sls_prd_key AND prd_end_dt IS NULL
    UNION ALL
    SELECT 'customer', sls_cust_id::VARCHAR, * FROM silver_sales ANTI JOIN crm_cust_info ON cst_id = sls_cust_id
)
SELECT dimension_name, missing_key, count(*) AS line_count, coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount,
       min(sls_order_dt) AS first_order_date, max(sls_order_dt) AS last_order_date
FROM orphans
GROUP BY ALL
