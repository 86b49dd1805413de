-- Every row of the sales feed, cleaned.
WITH crm_sales_details AS (FROM crm_sales_feed)
FROM {{silver_sales}}
