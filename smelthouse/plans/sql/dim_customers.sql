-- The customer dimension.
-- uses: silver_customers, silver_erp_persons, silver_erp_locations
WITH person AS (SELECT DISTINCT ON (cid) * FROM silver_erp_persons ORDER BY cid, bdate NULLS LAST, gen)
SELECT rank() OVER (ORDER BY cst_id) AS customer_key, cst_id AS customer_id, cst_key AS customer_number,
       cst_firstname AS first_name, cst_lastname AS last_name, cst_marital_status AS marital_status,
       coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS gender, dwh_create_date AS create_date,
       bdate AS birth_date,
       (SELECT min(cntry) FROM silver_erp_locations AS place WHERE place.cid = cst_key) AS country
FROM silver_customers LEFT JOIN person ON person.cid = cst_key
