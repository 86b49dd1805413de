-- The keys that repeat on the right side of a lookup.
-- uses: silver_customers, silver_erp_persons, silver_erp_locations, dim_products
WITH sides(lookup_name, side, key_value) AS (
    SELECT 'person', 'left', cst_key FROM silver_customers
    UNION ALL SELECT 'person', 'right', cid FROM silver_erp_persons
    UNION ALL SELECT 'location', 'left', cst_key FROM silver_customers
    UNION ALL SELECT 'location', 'right', cid FROM silver_erp_locations
    UNION ALL SELECT 'category', 'left', cat_id FROM silver_products WHERE prd_end_dt IS NULL
    UNION ALL SELECT 'category', 'right', id FROM erp_px_cat_g1v2
    UNION ALL SELECT 'product', 'left', sls_prd_key FROM crm_sales_details
    UNION ALL SELECT 'product', 'right', product_number FROM dim_products
)
SELECT lookup_name, key_value, count(*) FILTER (side = 'right') AS right_rows,
       count(*) FILTER (side = 'left') AS left_rows, left_rows * (right_rows - 1) AS extra_rows
FROM sides
WHERE key_value IS NOT NULL
GROUP BY lookup_name, key_value
HAVING right_rows > 1
