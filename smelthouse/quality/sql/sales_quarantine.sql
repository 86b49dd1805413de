-- The order lines that cannot be used, and why.
-- uses: silver_sales
SELECT *, concat_ws(',',
    if(coalesce(trim(sls_ord_num, ' '), '') = '', 'no_order', NULL),
    if(coalesce(trim(sls_prd_key, ' '), '') = '', 'no_product', NULL),
    if(sls_cust_id IS NULL, 'no_customer', NULL),
    if(sls_order_dt IS NULL, 'no_order_date', NULL),
    if(sls_ship_dt < sls_order_dt OR sls_due_dt < sls_order_dt, 'date_order', NULL),
    if(sls_quantity IS NULL OR sls_quantity = 0, 'no_quantity', NULL),
    if(sls_sales IS NULL, 'no_amount', NULL),
    if(sls_price > 0, NULL, 'bad_price')
) AS reasons
FROM silver_sales
WHERE reasons <> ''
