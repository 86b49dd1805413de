-- The cleaned lines of all exported sales files, each with the name of its file.
-- uses: export_rows
WITH crm_sales_details(file_name, sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
                       sls_sales, sls_quantity, sls_price) AS (
    SELECT file_name, field[1], field[2], try_cast(field[3] AS BIGINT),
           try_cast(field[4] AS INTEGER), try_cast(field[5] AS INTEGER), try_cast(field[6] AS INTEGER),
           try_cast(field[7] AS INTEGER), try_cast(field[8] AS INTEGER), try_cast(field[9] AS INTEGER)
    FROM export_rows
    WHERE source_name = 'crm_sales_details'
)
FROM {{silver_sales}}
