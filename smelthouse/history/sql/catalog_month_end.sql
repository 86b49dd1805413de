-- The valid product versions of each category at each month end of 2021 to 2025.
-- uses: silver_products
WITH month_ends AS (SELECT last_day(DATE '2021-01-01' + to_months(n::INTEGER)) AS month_end FROM range(60) AS t(n))
SELECT month_end, cat_id, count(*) AS products,
       count(*) FILTER (last_day(prd_start_dt) = month_end) AS started_in_month, avg(prd_cost) AS mean_cost
FROM month_ends JOIN silver_products ON month_end BETWEEN prd_start_dt AND coalesce(prd_end_dt, DATE '9999-12-31')
GROUP BY month_end, cat_id
