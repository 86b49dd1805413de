-- The cleaned product history.
-- uses: ended_product_versions
SELECT prd_id, translate(v.prd_key[:5], '-', '_') AS cat_id, v.prd_key[7:] AS prd_key, prd_nm,
       coalesce(v.prd_cost, 0) AS prd_cost,
       coalesce(
           MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'}[upper(trim(v.prd_line, ' '))],
           'n/a'
       ) AS prd_line,
       v.prd_start_dt::DATE AS prd_start_dt, prd_end_dt
FROM ended_product_versions AS v
