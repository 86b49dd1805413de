-- The rows of each table of a warehouse that is loaded from the exported files, and the findings of its load.
-- uses: export_rows, bronze_load_warnings, bronze_customers, bronze_products, bronze_sales, bronze_categories
-- uses: warehouse_refresh
WITH sources(table_name) AS (
    SELECT unnest(['crm_cust_info', 'crm_prd_info', 'crm_sales_details', 'erp_cust_az12', 'erp_loc_a101',
                   'erp_px_cat_g1v2'])
),
loaded AS (
    SELECT table_name, count(line_no) AS rows_written, count(field_count) AS damaged_lines
    FROM sources
    LEFT JOIN export_rows ON source_name = table_name
    LEFT JOIN bronze_load_warnings USING (source_name, file_name, line_no)
    GROUP BY table_name
),
crm_prd_info AS (FROM bronze_products),
erp_px_cat_g1v2 AS (FROM bronze_categories)
SELECT 'bronze' AS layer, * FROM loaded
UNION ALL BY NAME
SELECT 'silver' AS layer, table_name,
       if(table_name = 'crm_cust_info', (SELECT count(DISTINCT cst_id) FROM bronze_customers), rows_written)
           AS rows_written
FROM loaded
UNION ALL BY NAME
SELECT 'gold' AS layer, 'dim_customers' AS table_name, count(DISTINCT cst_id) AS rows_written FROM bronze_customers
UNION ALL BY NAME
SELECT 'gold' AS layer, 'dim_products' AS table_name, count(*) AS rows_written FROM {{dim_products}}
UNION ALL BY NAME
SELECT 'gold' AS layer, 'fact_sales' AS table_name, count(*) AS rows_written,
       count(*) - count(product_key) AS lines_without_product,
       (SELECT count(*) FROM bronze_sales ANTI JOIN bronze_customers ON sls_cust_id = cst_id)
           AS lines_without_customer,
       count(*) - (SELECT count(*) FROM bronze_sales) AS rows_added
FROM warehouse_refresh
