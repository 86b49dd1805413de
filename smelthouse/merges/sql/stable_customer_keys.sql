-- Customer keys: stored ids first, then those of the feed in order of arrival.
WITH ids(customer_id, first_received_at) AS (
    SELECT DISTINCT cst_id, NULL::TIMESTAMP FROM crm_cust_info
    UNION ALL
    SELECT cst_id, min(received_at) FROM crm_cust_feed ANTI JOIN crm_cust_info USING (cst_id) GROUP BY cst_id
)
SELECT customer_id, row_number() OVER (ORDER BY first_received_at NULLS FIRST, customer_id) AS customer_key,
       first_received_at
FROM ids
WHERE customer_id IS NOT NULL
