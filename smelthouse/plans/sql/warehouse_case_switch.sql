-- Lines and revenue by category and country, with exact comparisons and with ones that ignore case.
-- uses: described_fact, fact_sales_ignore_case, dim_customers_ignore_case
WITH sides AS (
    SELECT false AS is_after, category, country, product_key, sales_amount FROM described_fact
    UNION ALL
    SELECT true, category, country, product_key, sales_amount
    FROM fact_sales_ignore_case LEFT JOIN dim_customers_ignore_case USING (customer_key)
)
SELECT coalesce(category, 'n/a') AS category, coalesce(country, 'n/a') AS country,
       count(*) FILTER (NOT is_after) AS lines_before,
       count(*) FILTER (is_after) AS lines_after,
       count(*) FILTER (NOT is_after AND product_key IS NULL) AS no_product_before,
       count(*) FILTER (is_after AND product_key IS NULL) AS no_product_after,
       coalesce(sum(sales_amount) FILTER (NOT is_after), 0)::BIGINT AS amount_before,
       coalesce(sum(sales_amount) FILTER (is_after), 0)::BIGINT AS amount_after
FROM sides
GROUP BY 1, 2
