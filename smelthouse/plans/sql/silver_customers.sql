-- The latest record of each customer.
-- uses: cleaned_customer_records
SELECT DISTINCT ON (cst_id) * EXCLUDE (rank_in_day), TIMESTAMP '2026-01-01' AS dwh_create_date
FROM cleaned_customer_records
WHERE rank_in_day = 1
ORDER BY cst_id, cst_create_date DESC NULLS LAST
