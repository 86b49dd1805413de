-- The customer numbers that a system lacks, or whose records disagree.
-- uses: silver_customers, silver_erp_persons, silver_erp_locations
WITH records AS (
    SELECT 'crm' AS system, cst_key AS cid, cst_gndr AS gen FROM silver_customers
    UNION ALL BY NAME SELECT 'person' AS system, * FROM silver_erp_persons
    UNION ALL BY NAME SELECT 'location' AS system, * FROM silver_erp_locations
)
SELECT cid AS customer_number, count(*) FILTER (system = 'crm') AS crm_rows,
       count(*) FILTER (system = 'person') AS person_rows, count(*) FILTER (system = 'location') AS location_rows,
       count(DISTINCT nullif(gen, 'n/a')) > 1 AS gender_conflict, count(DISTINCT bdate) > 1 AS birth_date_conflict,
       count(DISTINCT nullif(cntry, 'n/a')) > 1 AS country_conflict
FROM records
WHERE cid IS NOT NULL
GROUP BY cid
HAVING 0 IN (crm_rows, person_rows, location_rows) OR gender_conflict OR birth_date_conflict OR country_conflict
