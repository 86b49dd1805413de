-- The order lines with each missing date filled in if their order has exactly one.
-- uses: silver_sales
WITH orders AS (
    SELECT sls_ord_num,
           if(count(DISTINCT sls_order_dt) = 1, any_value(sls_order_dt), NULL) AS ordered,
           if(count(DISTINCT sls_ship_dt) = 1, any_value(sls_ship_dt), NULL) AS shipped,
           if(count(DISTINCT sls_due_dt) = 1, any_value(sls_due_dt), NULL) AS due
    FROM silver_sales
    GROUP BY sls_ord_num
)
SELECT s.* REPLACE (
           coalesce(s.sls_order_dt, ordered) AS sls_order_dt, coalesce(s.sls_ship_dt, shipped) AS sls_ship_dt,
           coalesce(s.sls_due_dt, due) AS sls_due_dt
       ),
       concat_ws(
           ',',
           if(s.sls_order_dt IS NULL AND ordered IS NOT NULL, 'sls_order_dt', NULL),
           if(s.sls_ship_dt IS NULL AND shipped IS NOT NULL, 'sls_ship_dt', NULL),
           if(s.sls_due_dt IS NULL AND due IS NOT NULL, 'sls_due_dt', NULL)
       ) AS recovered_columns
FROM silver_sales AS s LEFT JOIN orders USING (sls_ord_num)
