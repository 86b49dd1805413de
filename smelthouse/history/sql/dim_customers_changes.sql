-- The customers that are new or different once the feed is merged.
-- uses: dim_customers, merge_customers
WITH merged_records AS (
    SELECT * REPLACE (cst_marital_status[1] AS cst_marital_status, cst_gndr[1] AS cst_gndr) FROM merge_customers
),
refreshed AS (WITH crm_cust_info AS (FROM merged_records) FROM {{dim_customers}})
SELECT customer_id, if(o.customer_key IS NULL, 'insert', 'update') AS change_type,
       if(change_type = 'insert', '', concat_ws(',',
           if(o.customer_number IS DISTINCT FROM n.customer_number, 'customer_number', NULL),
           if(o.first_name IS DISTINCT FROM n.first_name, 'first_name', NULL),
           if(o.last_name IS DISTINCT FROM n.last_name, 'last_name', NULL),
           if(o.marital_status IS DISTINCT FROM n.marital_status, 'marital_status', NULL),
           if(o.gender IS DISTINCT FROM n.gender, 'gender', NULL),
           if(o.birth_date IS DISTINCT FROM n.birth_date, 'birth_date', NULL),
           if(o.country IS DISTINCT FROM n.country, 'country', NULL)
       )) AS changed_columns,
       o.customer_key AS old_key, n.customer_key AS new_key
FROM refreshed AS n LEFT JOIN dim_customers AS o USING (customer_id)
WHERE change_type = 'insert' OR changed_columns <> ''
