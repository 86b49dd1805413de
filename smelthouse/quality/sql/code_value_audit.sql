-- Every raw spelling of the coded columns.
WITH cells(column_name, raw_value) AS (
    SELECT 'cst_marital_status', cst_marital_status FROM crm_cust_info
    UNION ALL SELECT 'cst_gndr', cst_gndr FROM crm_cust_info
    UNION ALL SELECT 'prd_line', prd_line FROM crm_prd_info
    UNION ALL SELECT 'gen', gen FROM erp_cust_az12
    UNION ALL SELECT 'cntry', cntry FROM erp_loc_a101
),
labels(column_name, code, mapped) AS (VALUES
    ('cst_marital_status', 'S', 'Single'), ('cst_marital_status', 'M', 'Married'),
    ('cst_gndr', 'F', 'Female'), ('cst_gndr', 'M', 'Male'),
    ('prd_line', 'M', 'Mountain'), ('prd_line', 'R', 'Road'), ('prd_line', 'S', 'Other Sales'),
    ('prd_line', 'T', 'Touring'),
    ('gen', 'F', 'Female'), ('gen', 'FEMALE', 'Female'), ('gen', 'M', 'Male'), ('gen', 'MALE', 'Male'),
    ('cntry', 'DE', 'Germany'), ('cntry', 'US', 'United States'), ('cntry', 'USA', 'United States')
),
counted AS (
    SELECT *, if(column_name = 'cntry', trim(raw_value, ' '), upper(trim(raw_value, ' '))) AS code,
           count(*) AS row_count
    FROM cells
    GROUP BY ALL
)
SELECT column_name, raw_value, coalesce(mapped, if(column_name = 'cntry' AND code <> '', code, 'n/a')) AS label,
       row_count, row_count / sum(row_count) OVER (PARTITION BY column_name) AS row_share
FROM counted LEFT JOIN labels USING (column_name, code)
