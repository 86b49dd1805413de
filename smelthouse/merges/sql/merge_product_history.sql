-- The product history after the whole feed is merged.
-- uses: corrected_product_versions
WITH crm_prd_info AS (FROM corrected_product_versions)
FROM {{silver_products}}
