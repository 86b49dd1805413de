-- The cleaned order lines, each with its raw row in the column `raw`.
WITH doubled AS (SELECT *, line AS raw FROM crm_sales_details AS line)
FROM (WITH crm_sales_details AS (FROM doubled) FROM {{silver_sales}})
