-- Sales of each product line by kind of customer.
-- uses: labelled_star
WITH kinds AS (
    SELECT product_line, gender, marital_status,
           if(order_date >= birth_date,
              (strftime(order_date, '%Y%m%d')::INTEGER - strftime(birth_date, '%Y%m%d')::INTEGER) // 100000 * 10,
              -1) AS age_decade,
           count(*) AS line_count, count(DISTINCT customer_id) AS customer_count,
           coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
    FROM labelled_star
    GROUP BY ALL
)
SELECT *, sales_amount / nullif(sum(sales_amount) OVER (PARTITION BY product_line), 0) AS line_share FROM kinds
