-- Each product's smallest key before and after the feed is merged.
-- uses: dim_products, corrected_product_versions
WITH refreshed AS (WITH crm_prd_info AS (FROM corrected_product_versions) FROM {{dim_products}}),
old_keys AS (SELECT category_id, product_number, min(product_key) AS old_key FROM dim_products GROUP BY ALL),
new_keys AS (SELECT category_id, product_number, min(product_key) AS new_key FROM refreshed GROUP BY ALL)
SELECT *, CASE WHEN old_key IS NULL THEN 'added' WHEN new_key IS NULL THEN 'removed'
               WHEN old_key = new_key THEN 'same' ELSE 'moved' END AS status
FROM old_keys FULL JOIN new_keys USING (category_id, product_number)
WHERE product_number IS NOT NULL
