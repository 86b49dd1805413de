-- The keys of the product dimension, and the next ones for products that only the feed brings.
-- uses: dim_products
WITH arrivals AS (
    SELECT translate(prd_key[:5], '-', '_') AS category_id, prd_key[7:] AS product_number,
           min(received_at) AS first_received_at
    FROM crm_prd_feed
    WHERE prd_id IS NOT NULL AND prd_key IS NOT NULL
    GROUP BY ALL
)
SELECT category_id, product_number, product_key, NULL::TIMESTAMP AS first_received_at FROM dim_products
UNION ALL
SELECT category_id, product_number,
       (SELECT count(*) FROM dim_products) + rank() OVER (ORDER BY first_received_at, category_id, product_number),
       first_received_at
FROM arrivals ANTI JOIN dim_products USING (category_id, product_number)
