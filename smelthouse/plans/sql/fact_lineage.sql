-- For each row of the fact that the exported files give, the file lines that made it.
-- uses: export_rows
WITH placed AS (SELECT *, file_name || ':' || line_no AS origin FROM export_rows),
lines AS (
    WITH crm_sales_details AS (
        SELECT field[1] AS sls_ord_num, field[2] AS sls_prd_key, try_cast(field[3] AS BIGINT) AS sls_cust_id,
               0 AS sls_order_dt, 0 AS sls_ship_dt, 0 AS sls_due_dt, try_cast(field[7] AS INTEGER) AS sls_sales,
               try_cast(field[8] AS INTEGER) AS sls_quantity, try_cast(field[9] AS INTEGER) AS sls_price, origin
        FROM placed WHERE source_name = 'crm_sales_details'
    )
    FROM {{silver_sales}}
),
products AS (
    SELECT field[2][7:] AS number, replace(field[2][:5], '-', '_') AS category_id, origin
    FROM placed WHERE source_name = 'crm_prd_info'
    QUALIFY lead(try_cast(field[6] AS TIMESTAMP)) OVER (
        PARTITION BY field[2]
        ORDER BY try_cast(field[6] AS TIMESTAMP) NULLS FIRST, try_cast(field[1] AS BIGINT) NULLS FIRST,
                 field[3] NULLS FIRST, try_cast(field[4] AS INTEGER) NULLS FIRST, field[5] NULLS FIRST,
                 file_name, line_no
    ) IS NULL
),
categories AS (SELECT field[1] AS category_id, origin FROM placed WHERE source_name = 'erp_px_cat_g1v2'),
winners AS (
    SELECT DISTINCT ON (id) try_cast(field[1] AS BIGINT) AS id, field[2] AS number, origin
    FROM placed WHERE source_name = 'crm_cust_info' AND id IS NOT NULL
    ORDER BY id, try_cast(field[7] AS DATE) DESC NULLS LAST, field[2] NULLS LAST, field[3] NULLS LAST,
             field[4] NULLS LAST, field[5] NULLS LAST, field[6] NULLS LAST, file_name, line_no
),
customers AS (SELECT *, rank() OVER (ORDER BY id) AS customer_key FROM winners),
persons AS (
    SELECT DISTINCT ON (number) regexp_replace(field[1], '^NAS', '') AS number, origin
    FROM placed WHERE source_name = 'erp_cust_az12'
    ORDER BY number, if(try_cast(field[2] AS DATE) <= DATE '2026-01-01', try_cast(field[2] AS DATE), NULL) NULLS LAST,
             MAP {'F': 1, 'FEMALE': 1, 'M': 2, 'MALE': 2}[upper(trim(field[3], ' '))] NULLS LAST, file_name, line_no
),
places AS (
    SELECT DISTINCT ON (number) replace(field[1], '-', '') AS number, origin
    FROM placed WHERE source_name = 'erp_loc_a101'
    ORDER BY number, coalesce(
        MAP {'DE': 'Germany', 'US': 'United States', 'USA': 'United States'}[trim(field[2], ' ')],
        nullif(trim(field[2], ' '), ''),
        'n/a'
    ), file_name, line_no
)
SELECT lines.origin AS sales_origin, products.origin AS product_origin, categories.origin AS category_origin,
       customers.origin AS customer_origin, persons.origin AS person_origin, places.origin AS location_origin,
       sls_ord_num AS order_number, customer_key, sls_sales AS sales_amount
FROM lines
LEFT JOIN products ON products.number = sls_prd_key
LEFT JOIN categories ON categories.category_id = products.category_id
LEFT JOIN customers ON customers.id = sls_cust_id
LEFT JOIN persons ON persons.number = customers.number
LEFT JOIN places ON places.number = customers.number
