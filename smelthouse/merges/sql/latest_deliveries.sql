-- The cleaned lines of the latest delivery of each order in the feed.
-- uses: cleaned_sales_feed
FROM cleaned_sales_feed
WHERE sls_ord_num IS NOT NULL
QUALIFY received_at = max(received_at) OVER (PARTITION BY sls_ord_num)
