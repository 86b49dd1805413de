-- Each order line with the greatest of the product versions whose period holds the order date.
-- uses: silver_sales, silver_products
WITH chosen AS (
    SELECT DISTINCT ON (sls_prd_key, sls_order_dt) sls_prd_key, sls_order_dt, prd_id, cat_id, prd_cost
    FROM (SELECT DISTINCT sls_prd_key, sls_order_dt FROM silver_sales)
    JOIN silver_products
        ON prd_key = sls_prd_key AND sls_order_dt BETWEEN prd_start_dt AND coalesce(prd_end_dt, DATE '9999-12-31')
    ORDER BY sls_prd_key, sls_order_dt, prd_start_dt DESC, prd_id DESC NULLS LAST, cat_id DESC, prd_cost DESC
)
SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_quantity, sls_sales, prd_id, cat_id, prd_cost,
       sls_sales - sls_quantity::BIGINT * prd_cost AS margin
FROM silver_sales LEFT JOIN chosen USING (sls_prd_key, sls_order_dt)
