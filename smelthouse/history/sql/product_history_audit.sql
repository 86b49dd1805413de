-- The product histories with broken validity periods.
-- uses: ended_product_versions
SELECT prd_key AS raw_key, count(*) AS versions, count(*) FILTER (prd_start_dt IS NULL) AS missing_starts,
       count(*) FILTER (prd_end_dt < prd_start_dt::DATE) AS inverted_periods,
       count(*) FILTER (prd_end_dt IS NULL) AS open_versions
FROM ended_product_versions
GROUP BY prd_key
HAVING missing_starts > 0 OR inverted_periods > 0 OR open_versions > 1
