-- The fact when the case of A to Z counts neither in product histories nor in the lookups of products and categories.
-- uses: order_lines, dim_customers
WITH letters(small, capital) AS (VALUES ('abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')),
open_versions AS (
    SELECT *, translate(prd_key[:5], '-', '_') AS category_id, translate(category_id, small, capital) AS folded
    FROM crm_prd_info, letters
    QUALIFY lead(prd_start_dt) OVER (
        PARTITION BY translate(prd_key, small, capital)
        ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST, prd_cost NULLS FIRST,
                 prd_line NULLS FIRST, prd_key
    ) IS NULL
),
described AS (
    SELECT prd_start_dt::DATE AS start_date, prd_key[7:] AS number, prd_id AS product_id, prd_nm, category_id,
           cat AS category, subcat, maintenance, coalesce(prd_cost, 0) AS cost,
           coalesce(
               MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'}[upper(trim(prd_line, ' '))],
               'n/a'
           ) AS product_line
    FROM open_versions
    LEFT JOIN (SELECT *, translate(id, small, capital) AS folded FROM erp_px_cat_g1v2, letters) USING (folded)
),
products AS (
    SELECT row_number() OVER (
               ORDER BY start_date NULLS FIRST, number NULLS FIRST, product_id NULLS FIRST, prd_nm NULLS FIRST,
                        category_id NULLS FIRST, category NULLS FIRST, subcat NULLS FIRST, maintenance NULLS FIRST,
                        cost, product_line
           ) AS product_key,
           translate(number, small, capital) AS folded, product_id, category
    FROM described, letters
)
SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity, price,
       product_id, category
FROM (SELECT *, translate(product_number, small, capital) AS folded FROM order_lines, letters)
LEFT JOIN products USING (folded)
LEFT JOIN dim_customers USING (customer_id)
