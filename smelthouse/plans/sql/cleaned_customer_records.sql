-- Every customer record with an id, cleaned, and its rank among the records of that id and day.
SELECT cst_id, cst_key,
       trim(r.cst_firstname, ' ') AS cst_firstname,
       trim(r.cst_lastname, ' ') AS cst_lastname,
       coalesce(MAP {'S': 'Single', 'M': 'Married'}[upper(trim(r.cst_marital_status, ' '))], 'n/a')
           AS cst_marital_status,
       coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(r.cst_gndr, ' '))], 'n/a') AS cst_gndr,
       cst_create_date,
       row_number() OVER (
           PARTITION BY cst_id, cst_create_date
           ORDER BY r.cst_key NULLS LAST, r.cst_firstname NULLS LAST, r.cst_lastname NULLS LAST,
                    r.cst_marital_status NULLS LAST, r.cst_gndr NULLS LAST
       ) AS rank_in_day
FROM crm_cust_info AS r
WHERE cst_id IS NOT NULL
