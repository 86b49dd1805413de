-- The raw product versions after the whole feed is merged.
WITH winners AS (
    SELECT DISTINCT ON (prd_id) * EXCLUDE (received_at)
    FROM crm_prd_feed
    WHERE prd_id IS NOT NULL
    ORDER BY prd_id, received_at DESC, prd_key NULLS LAST, prd_nm NULLS LAST, prd_cost NULLS LAST,
             prd_line NULLS LAST, prd_start_dt NULLS LAST
)
FROM crm_prd_info ANTI JOIN winners USING (prd_id)
UNION ALL
FROM winners
