-- Sales by every subset of year, country and category.
-- uses: labelled_star
SELECT grouping(order_year, country, category)::INTEGER AS rolled_up, order_year, country, category,
       count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount,
       count(DISTINCT order_number) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM labelled_star
GROUP BY CUBE (order_year, country, category)
HAVING line_count > 0
