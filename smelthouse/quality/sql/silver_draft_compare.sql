-- The rows of each silver table that only the current or only the earlier rules give.
-- uses: silver_customers, silver_products, sales_before_and_after, silver_sales
-- uses: silver_erp_persons, silver_erp_locations
WITH draft_products AS (
    SELECT prd_id, translate(v.prd_key[:5], '-', '_') AS cat_id, v.prd_key[7:] AS prd_key, prd_nm, prd_cost,
           coalesce(
               MAP {'M': 'Mountain', 'R': 'Road', 'S': 'orher Sales', 'T': 'Touring'}[upper(trim(v.prd_line, ' '))],
               'n/a'
           ) AS prd_line,
           v.prd_start_dt::DATE AS prd_start_dt, prd_end_dt
    FROM ended_product_versions AS v
),
draft_sales AS (
    SELECT * EXCLUDE (raw) REPLACE (coalesce(sls_sales, raw.sls_sales) AS sls_sales) FROM sales_before_and_after
),
draft_locations AS (
    SELECT translate(cid, '-', '') AS cid,
           coalesce(
               MAP {'DE': 'Germany', 'US': 'United state', 'USA': 'United state'}[trim(cntry, ' ')],
               nullif(trim(cntry, ' '), ''),
               'n/a'
           ) AS cntry
    FROM erp_loc_a101
),
entries(table_name, content, in_current, in_draft) AS (
    SELECT 'crm_cust_info', r::VARCHAR, 1, if(cst_id = 0, 0, 1) FROM silver_customers AS r
    UNION ALL SELECT 'crm_prd_info', r::VARCHAR, 1, 0 FROM silver_products AS r
    UNION ALL SELECT 'crm_prd_info', r::VARCHAR, 0, 1 FROM draft_products AS r
    UNION ALL SELECT 'crm_sales_details', r::VARCHAR, 1, 0 FROM silver_sales AS r
    UNION ALL SELECT 'crm_sales_details', r::VARCHAR, 0, 1 FROM draft_sales AS r
    UNION ALL SELECT 'erp_cust_az12', r::VARCHAR, 1, 1 FROM silver_erp_persons AS r
    UNION ALL SELECT 'erp_loc_a101', r::VARCHAR, 1, 0 FROM silver_erp_locations AS r
    UNION ALL SELECT 'erp_loc_a101', r::VARCHAR, 0, 1 FROM draft_locations AS r
    UNION ALL SELECT 'erp_px_cat_g1v2', r::VARCHAR, 1, 1 FROM erp_px_cat_g1v2 AS r
    UNION ALL
    SELECT unnest(['crm_cust_info', 'crm_prd_info', 'crm_sales_details', 'erp_cust_az12', 'erp_loc_a101',
                   'erp_px_cat_g1v2']), NULL, 0, 0
),
copies AS (SELECT table_name, content, sum(in_current) AS c, sum(in_draft) AS d FROM entries GROUP BY ALL)
SELECT table_name, sum(c)::BIGINT AS current_rows, sum(d)::BIGINT AS draft_rows,
       sum(c - least(c, d))::BIGINT AS only_current, sum(d - least(c, d))::BIGINT AS only_draft
FROM copies
GROUP BY ALL
