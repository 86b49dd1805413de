-- The ten best sellers of each country and year.
-- uses: labelled_star
WITH sold AS (
    SELECT country, order_year, product_number, coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount,
           coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM labelled_star
    WHERE product_number IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT country, order_year,
       row_number() OVER (PARTITION BY country, order_year ORDER BY sales_amount DESC, product_number)::INTEGER
           AS sales_rank,
       product_number, sales_amount, quantity
FROM sold
QUALIFY sales_rank <= 10
