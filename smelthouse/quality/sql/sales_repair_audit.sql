-- Lines and revenue for each combination of faults in amount and price.
-- uses: sales_before_and_after
SELECT CASE WHEN raw.sls_sales IS NULL THEN 'missing'
            WHEN raw.sls_sales < 1 THEN 'not_positive'
            WHEN raw.sls_quantity IS NULL OR raw.sls_price IS NULL THEN 'unchecked'
            WHEN raw.sls_sales <> sls_sales THEN 'mismatch'
            ELSE 'ok' END AS sales_case,
       CASE WHEN raw.sls_price IS NULL THEN 'missing' WHEN raw.sls_price < 1 THEN 'not_positive' ELSE 'ok' END
           AS price_case,
       count(*) AS line_count, coalesce(sum(raw.sls_sales), 0)::BIGINT AS raw_amount,
       coalesce(sum(sls_sales), 0)::BIGINT AS clean_amount,
       count(*) - count(sls_sales) FILTER (sls_price > 0) AS unresolved_lines
FROM sales_before_and_after
GROUP BY ALL
