-- The customer dimension that a refresh gives once the customers last seen before 2023 are erased from the sources.
-- uses: silver_sales, silver_customers
WITH inactive AS (
    SELECT cst_id
    FROM (
        SELECT cst_id, cst_create_date FROM crm_cust_info UNION ALL SELECT sls_cust_id, sls_order_dt FROM silver_sales
    )
    SEMI JOIN crm_cust_info USING (cst_id)
    GROUP BY cst_id HAVING max(cst_create_date) < DATE '2023-01-01'
),
former AS (SELECT DISTINCT cst_id, cst_key FROM crm_cust_info SEMI JOIN inactive USING (cst_id)),
freed AS (SELECT cst_key FROM former EXCEPT SELECT cst_key FROM silver_customers ANTI JOIN inactive USING (cst_id)),
persons AS (SELECT *, regexp_replace(cid, '^NAS', '') AS cst_key FROM erp_cust_az12),
places AS (SELECT *, replace(cid, '-', '') AS cst_key FROM erp_loc_a101),
losses AS (
    SELECT cst_id, count(*) AS lost
    FROM (SELECT cst_key FROM persons UNION ALL SELECT cst_key FROM places)
    JOIN freed USING (cst_key) JOIN former USING (cst_key)
    GROUP BY cst_id
),
records AS (
    FROM crm_cust_info ANTI JOIN inactive USING (cst_id)
    UNION ALL BY NAME SELECT cst_id, cst_create_date FROM crm_cust_info SEMI JOIN inactive USING (cst_id)
),
rebuilt AS (
    WITH crm_cust_info AS (FROM records),
    erp_cust_az12 AS (FROM persons ANTI JOIN freed USING (cst_key)),
    erp_loc_a101 AS (FROM places ANTI JOIN freed USING (cst_key))
    FROM {{dim_customers}}
)
SELECT rebuilt.* EXCLUDE (create_date), inactive.cst_id IS NOT NULL AS erased, coalesce(lost, 0) AS erp_rows_deleted
FROM rebuilt LEFT JOIN inactive ON inactive.cst_id = customer_id LEFT JOIN losses ON losses.cst_id = customer_id
