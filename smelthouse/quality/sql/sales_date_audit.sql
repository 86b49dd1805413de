-- Why integer dates are rejected, and how many their order could supply.
-- uses: sales_before_and_after
WITH dates(sls_ord_num, column_name, digits, day) AS (
    SELECT sls_ord_num, 'sls_order_dt', raw.sls_order_dt, sls_order_dt FROM sales_before_and_after
    UNION ALL SELECT sls_ord_num, 'sls_ship_dt', raw.sls_ship_dt, sls_ship_dt FROM sales_before_and_after
    UNION ALL SELECT sls_ord_num, 'sls_due_dt', raw.sls_due_dt, sls_due_dt FROM sales_before_and_after
),
orders AS (SELECT sls_ord_num, column_name, count(DISTINCT day) AS valid_days FROM dates GROUP BY ALL)
SELECT column_name,
       CASE WHEN digits IS NULL THEN 'missing' WHEN digits = 0 THEN 'zero'
            WHEN length(digits::VARCHAR) <> 8 THEN 'wrong_length' WHEN day IS NULL THEN 'not_a_date'
            ELSE 'valid' END AS verdict,
       count(*) AS line_count, min(digits) AS smallest, max(digits) AS largest,
       count(*) FILTER (day IS NULL AND valid_days = 1) AS recoverable_lines
FROM dates LEFT JOIN orders USING (sls_ord_num, column_name)
GROUP BY ALL
