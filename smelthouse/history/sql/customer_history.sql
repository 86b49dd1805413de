-- The periods in which a customer's attributes stayed the same.
-- uses: cleaned_customer_records
WITH starts AS (
    SELECT *, [cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr] AS state
    FROM cleaned_customer_records
    WHERE rank_in_day = 1 AND cst_create_date IS NOT NULL
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cst_id ORDER BY cst_create_date)
)
SELECT cst_id, (row_number() OVER timeline)::INTEGER AS version_no,
       cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
       cst_create_date AS valid_from, lead(cst_create_date) OVER timeline - 1 AS valid_to
FROM starts
WINDOW timeline AS (PARTITION BY cst_id ORDER BY cst_create_date)
