-- Days to ship by country and month.
-- uses: order_lines, dim_customers
WITH markets AS (
    SELECT coalesce(country, 'n/a') AS country, date_trunc('month', order_date)::DATE AS order_month,
           count(*) AS line_count, count(*) FILTER (shipping_date > due_date) AS late_lines,
           list_sort(list((shipping_date - order_date)::INTEGER)) AS delays
    FROM order_lines LEFT JOIN dim_customers USING (customer_id)
    WHERE shipping_date >= order_date
    GROUP BY ALL
)
SELECT * EXCLUDE (delays), list_avg(delays) AS mean_days, delays[(line_count + 1) // 2] AS median_days,
       delays[(95 * line_count + 99) // 100] AS p95_days
FROM markets
