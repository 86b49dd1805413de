-- The lines priced far from the median of their product and year.
-- uses: silver_sales
SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_price,
       quantile_disc(sls_price, 0.5) OVER peers AS median_price, count(*) OVER peers AS group_lines
FROM silver_sales
WHERE sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL AND sls_price > 0
WINDOW peers AS (PARTITION BY sls_prd_key, year(sls_order_dt))
QUALIFY group_lines >= 10 AND (sls_price > 3 * median_price OR 3 * sls_price < median_price)
