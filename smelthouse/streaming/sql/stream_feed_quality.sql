-- Bad dates and repairs in the sales feed, in windows of 24 hours that start every 6.
WITH crm_sales_details AS (FROM crm_sales_feed),
windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, received_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM {{sales_before_and_after}}
)
SELECT window_start, count(*) AS line_count,
       count(*) FILTER (sls_order_dt IS NULL OR sls_ship_dt IS NULL OR sls_due_dt IS NULL) AS bad_date_lines,
       count(*) FILTER (sls_sales IS DISTINCT FROM raw.sls_sales OR sls_price IS DISTINCT FROM raw.sls_price)
           AS repaired_lines,
       repaired_lines / line_count AS repaired_share
FROM windowed
GROUP BY window_start
