-- The final status of each feed line whose customer is not stored.
WITH arrivals AS (SELECT cst_id, min(received_at) AS arrived FROM crm_cust_feed GROUP BY cst_id)
SELECT sls_ord_num, sls_prd_key, sls_cust_id, received_at, arrived AS customer_received_at,
       CASE WHEN arrived IS NULL THEN 'expired' WHEN arrived > received_at THEN 'waited' ELSE 'ready' END AS status
FROM (FROM crm_sales_feed ANTI JOIN crm_cust_info ON cst_id = sls_cust_id)
LEFT JOIN arrivals ON cst_id = sls_cust_id AND arrived <= received_at + INTERVAL 48 HOUR
WHERE sls_cust_id IS NOT NULL
