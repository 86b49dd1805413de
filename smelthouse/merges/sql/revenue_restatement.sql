-- What each day's deliveries did to each month's revenue, from all lines as they were known on every day.
-- uses: silver_sales, cleaned_sales_feed
WITH lines AS (
    SELECT sls_ord_num, date_trunc('month', sls_order_dt)::DATE AS order_month, coalesce(sls_sales, 0) AS amount,
           coalesce(received_at, '-infinity') AS received_at
    FROM (FROM silver_sales UNION ALL BY NAME FROM cleaned_sales_feed WHERE sls_ord_num IS NOT NULL)
),
delivered AS (SELECT DISTINCT received_at::DATE AS received_date, sls_ord_num FROM lines WHERE isfinite(received_at)),
known AS (
    SELECT received_date, is_after, lines.*
    FROM (SELECT DISTINCT received_date FROM delivered), (VALUES (false), (true)) AS sides(is_after), lines
    WHERE received_at::DATE < received_date + is_after::INT
    QUALIFY received_at = max(received_at) OVER (PARTITION BY received_date, is_after, sls_ord_num)
),
entries AS (
    SELECT known.*, CASE
        WHEN delivered.sls_ord_num IS NULL THEN NULL
        WHEN NOT is_after THEN 'reversed'
        WHEN bool_and(is_after) OVER (PARTITION BY known.received_date, known.sls_ord_num) THEN 'new'
        ELSE 'rebooked'
    END AS entry
    FROM known
    LEFT JOIN delivered ON delivered.received_date = known.received_date AND delivered.sls_ord_num = known.sls_ord_num
)
SELECT received_date, order_month,
       sum(if(is_after, 0, amount))::BIGINT AS opening_amount,
       sum(if(entry = 'new', amount, 0))::BIGINT AS new_amount,
       sum(if(entry = 'reversed', amount, 0))::BIGINT AS reversed_amount,
       sum(if(entry = 'rebooked', amount, 0))::BIGINT AS rebooked_amount,
       sum(if(is_after, amount, 0))::BIGINT AS closing_amount
FROM entries
GROUP BY ALL
HAVING count(entry) > 0
