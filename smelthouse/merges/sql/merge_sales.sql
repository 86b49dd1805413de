-- The order lines after the whole feed is merged.
-- uses: silver_sales, latest_deliveries
FROM silver_sales ANTI JOIN latest_deliveries USING (sls_ord_num)
UNION ALL BY NAME
FROM latest_deliveries
