-- Monthly revenue of each category from 2021 to 2025.
-- uses: labelled_star
WITH sold AS (
    SELECT category, order_month, sum(sales_amount) AS amount
    FROM labelled_star
    WHERE order_year BETWEEN 2021 AND 2025
    GROUP BY ALL
),
grid AS (
    SELECT category, unnest(range(DATE '2021-01-01', DATE '2026-01-01', INTERVAL 1 MONTH))::DATE AS order_month
    FROM (SELECT DISTINCT category FROM sold)
)
SELECT category, order_month, coalesce(amount, 0)::BIGINT AS sales_amount,
       sum(sales_amount) OVER (PARTITION BY category, year(order_month) ORDER BY order_month)::BIGINT
           AS year_to_date,
       avg(sales_amount) OVER (timeline ROWS 2 PRECEDING) AS moving_average,
       sales_amount / nullif(lag(sales_amount, 12) OVER timeline, 0) AS prior_year_ratio
FROM grid LEFT JOIN sold USING (category, order_month)
WINDOW timeline AS (PARTITION BY category ORDER BY order_month)
