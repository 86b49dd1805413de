-- Statistics of every source column.
WITH cells AS (
    FROM (SELECT 'crm_cust_info' AS table_name, COLUMNS(*)::VARCHAR FROM crm_cust_info)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    UNION ALL FROM (SELECT 'crm_prd_info' AS table_name, COLUMNS(*)::VARCHAR FROM crm_prd_info)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    UNION ALL FROM (SELECT 'crm_sales_details' AS table_name, COLUMNS(*)::VARCHAR FROM crm_sales_details)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    UNION ALL FROM (SELECT 'erp_cust_az12' AS table_name, COLUMNS(*)::VARCHAR FROM erp_cust_az12)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    UNION ALL FROM (SELECT 'erp_loc_a101' AS table_name, COLUMNS(*)::VARCHAR FROM erp_loc_a101)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    UNION ALL FROM (SELECT 'erp_px_cat_g1v2' AS table_name, COLUMNS(*)::VARCHAR FROM erp_px_cat_g1v2)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
),
counted AS (SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS copies FROM cells),
declared AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN ('crm_cust_info', 'crm_prd_info', 'crm_sales_details', 'erp_cust_az12', 'erp_loc_a101',
                         'erp_px_cat_g1v2')
)
SELECT table_name, column_name, count(copies) AS row_count, count(copies) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count, coalesce(max(copies), 0) AS top_count,
       if(is_text, count(*) FILTER (cell SIMILAR TO ' *'), NULL) AS blank_count,
       if(is_text, count(*) FILTER (cell NOT SIMILAR TO ' *' AND (cell LIKE ' %' OR cell LIKE '% ')), NULL)
           AS padded_count,
       if(is_text, coalesce(max(length(cell)), 0), NULL)::INTEGER AS max_length
FROM declared LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
