-- The customer dimension when the case of A to Z counts neither in ERP ids nor in country codes.
-- uses: dim_customers
WITH letters(small, capital) AS (VALUES ('abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')),
persons AS (SELECT translate(cid, small, capital) AS cid, bdate, gen FROM erp_cust_az12, letters),
places AS (
    SELECT translate(cid, small, capital) AS cid,
           if(cntry SIMILAR TO ' *([Dd][Ee]|[Uu][Ss][Aa]?) *', upper(cntry), cntry) AS cntry
    FROM erp_loc_a101, letters
),
person AS (
    WITH erp_cust_az12 AS (FROM persons)
    SELECT DISTINCT ON (cid) * FROM {{silver_erp_persons}} ORDER BY cid, bdate NULLS LAST, gen
),
place AS (
    WITH erp_loc_a101 AS (FROM places)
    SELECT cid, min(cntry) AS cntry FROM {{silver_erp_locations}} GROUP BY cid
),
crm AS (
    SELECT cst_id AS customer_id, translate(cst_key, small, capital) AS cid, cst_gndr
    FROM silver_customers, letters
)
SELECT dim_customers.* REPLACE (
    coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS gender, bdate AS birth_date, cntry AS country
)
FROM dim_customers JOIN crm USING (customer_id) LEFT JOIN person USING (cid) LEFT JOIN place USING (cid)
