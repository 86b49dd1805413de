-- The customers after the whole feed is merged.
-- uses: silver_customers
WITH newest AS (
    FROM crm_cust_feed
    QUALIFY rank() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST, received_at DESC) = 1
),
offered AS (
    WITH crm_cust_info AS (FROM newest)
    FROM {{silver_customers}} JOIN (SELECT DISTINCT cst_id, received_at FROM newest) USING (cst_id)
)
SELECT DISTINCT ON (cst_id) * EXCLUDE (dwh_create_date),
       CASE WHEN cst_id NOT IN (SELECT cst_id FROM silver_customers) THEN 'inserted'
            WHEN received_at IS NULL THEN 'kept'
            ELSE 'updated' END AS outcome
FROM (FROM silver_customers UNION ALL BY NAME FROM offered)
ORDER BY cst_id, cst_create_date DESC NULLS LAST, received_at DESC NULLS LAST
