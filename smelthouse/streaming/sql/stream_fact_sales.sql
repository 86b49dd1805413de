-- The whole sales feed as fact rows.
WITH crm_sales_details AS (FROM crm_sales_feed)
FROM {{fact_sales}}
