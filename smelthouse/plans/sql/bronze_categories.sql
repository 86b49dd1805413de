-- The exported category files as rows.
-- uses: export_rows
SELECT field[1] AS id, field[2] AS cat, field[3] AS subcat, field[4] AS maintenance
FROM export_rows
WHERE source_name = 'erp_px_cat_g1v2'
