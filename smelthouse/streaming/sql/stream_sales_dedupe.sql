-- The distinct lines of the sales feed.
SELECT DISTINCT * EXCLUDE (received_at) FROM crm_sales_feed
