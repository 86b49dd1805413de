-- Lines and revenue of each month in each layer.
-- uses: sales_before_and_after, fact_sales
WITH loaded AS (
    SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*) AS source_lines,
           coalesce(sum(raw.sls_sales), 0)::BIGINT AS bronze_amount,
           coalesce(sum(sls_sales), 0)::BIGINT AS silver_amount
    FROM sales_before_and_after
    GROUP BY ALL
),
keyed AS (
    SELECT date_trunc('month', order_date)::DATE AS fact_month, count(*) AS gold_lines,
           coalesce(sum(sales_amount), 0)::BIGINT AS gold_amount,
           coalesce(sum(sales_amount) FILTER (product_key + customer_key IS NULL), 0)::BIGINT AS unmatched_amount
    FROM fact_sales
    GROUP BY ALL
)
SELECT order_month, source_lines, gold_lines, bronze_amount, silver_amount, gold_amount, unmatched_amount
FROM loaded JOIN keyed ON order_month IS NOT DISTINCT FROM fact_month
