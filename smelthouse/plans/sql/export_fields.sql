-- Every field that a load binds to a column: its text, and the same text if it is a valid value of the type.
WITH layout(source_name, names, types) AS (VALUES
    ('crm_cust_info',
     ['cst_id', 'cst_key', 'cst_firstname', 'cst_lastname', 'cst_marital_status', 'cst_gndr', 'cst_create_date'],
     ['bigint', 'text', 'text', 'text', 'text', 'text', 'date']),
    ('crm_prd_info',
     ['prd_id', 'prd_key', 'prd_nm', 'prd_cost', 'prd_line', 'prd_start_dt'],
     ['bigint', 'text', 'text', 'int', 'text', 'timestamp']),
    ('crm_sales_details',
     ['sls_ord_num', 'sls_prd_key', 'sls_cust_id', 'sls_order_dt', 'sls_ship_dt', 'sls_due_dt', 'sls_sales',
      'sls_quantity', 'sls_price'],
     ['text', 'text', 'bigint', 'int', 'int', 'int', 'int', 'int', 'int']),
    ('erp_cust_az12', ['cid', 'bdate', 'gen'], ['text', 'date', 'text']),
    ('erp_loc_a101', ['cid', 'cntry'], ['text', 'text']),
    ('erp_px_cat_g1v2', ['id', 'cat', 'subcat', 'maintenance'], ['text', 'text', 'text', 'text'])
),
columns_of AS (
    SELECT source_name, unnest(names) AS column_name, unnest(types) AS kind,
           generate_subscripts(names, 1) AS place, len(names) AS expected_fields
    FROM layout
),
data_lines AS (
    SELECT *, string_split(rtrim(line_text, chr(13)), ',') AS fields
    FROM export_lines
    WHERE line_no > 1 AND trim(rtrim(line_text, chr(13)), ' ') <> ''
),
bound AS (
    SELECT *, nullif(nullif(fields[place], ''), '\N') AS sent, trim(sent, ' ') AS bare
    FROM columns_of LEFT JOIN data_lines USING (source_name)
)
SELECT source_name, file_name, line_no, line_text, len(fields) AS field_count, expected_fields, column_name,
       place, sent,
       CASE
           WHEN kind = 'text' THEN sent
           WHEN kind = 'int' AND bare SIMILAR TO '[+-]?[0-9]+' THEN try_cast(bare AS INTEGER)::VARCHAR
           WHEN kind = 'bigint' AND bare SIMILAR TO '[+-]?[0-9]+' THEN try_cast(bare AS BIGINT)::VARCHAR
           WHEN bare LIKE '0000%' THEN NULL
           WHEN kind = 'date' AND bare SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_cast(bare AS DATE)::VARCHAR
           WHEN kind = 'timestamp' AND bare SIMILAR TO '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'
               THEN try_cast(bare AS TIMESTAMP)::VARCHAR
       END AS loaded
FROM bound
