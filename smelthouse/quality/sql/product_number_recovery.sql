-- Unknown product numbers on order lines that fit exactly one current number but for case and white space.
-- uses: order_lines, dim_products
WITH bared AS (
    SELECT product_number,
           regexp_replace(
               translate(product_number, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
               '[\pZ\t-\r\x{85}]', '', 'g'
           ) AS bare
    FROM (SELECT product_number FROM order_lines UNION SELECT product_number FROM dim_products)
),
meanings AS (
    SELECT sent.product_number AS sent_number, any_value(known.product_number) AS meant
    FROM (FROM bared ANTI JOIN dim_products USING (product_number)) AS sent
    JOIN (FROM bared SEMI JOIN dim_products USING (product_number)) AS known USING (bare)
    WHERE bare <> ''
    GROUP BY sent_number
    HAVING count(*) = 1
)
SELECT sent_number, meant AS product_number, count(*) AS line_count,
       coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM order_lines JOIN meanings ON order_lines.product_number = sent_number
GROUP BY sent_number, meant
