-- The fact, with attributes of both dimensions, of a warehouse that is loaded from the exported files.
-- uses: export_rows, bronze_customers, bronze_products, bronze_sales, bronze_categories
WITH crm_cust_info AS (FROM bronze_customers),
crm_prd_info AS (FROM bronze_products),
crm_sales_details AS (FROM bronze_sales),
erp_px_cat_g1v2 AS (FROM bronze_categories),
erp_cust_az12(cid, bdate, gen) AS (
    SELECT field[1], try_cast(field[2] AS DATE), field[3] FROM export_rows WHERE source_name = 'erp_cust_az12'
),
erp_loc_a101(cid, cntry) AS (SELECT field[1], field[2] FROM export_rows WHERE source_name = 'erp_loc_a101')
FROM {{described_fact}}
