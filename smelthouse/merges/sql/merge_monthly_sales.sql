-- The monthly product summary of the merged order lines.
-- uses: merge_sales
SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, sls_prd_key, count(*) AS line_count,
       coalesce(sum(sls_quantity), 0)::BIGINT AS quantity, coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
FROM merge_sales
GROUP BY ALL
