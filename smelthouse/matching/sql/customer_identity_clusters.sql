-- Clusters of customer ids, from the full closure of shared customer numbers.
WITH RECURSIVE holders AS (
    SELECT DISTINCT cst_id, cst_key FROM crm_cust_info WHERE cst_id IS NOT NULL AND trim(cst_key, ' ') <> ''
),
links AS (SELECT DISTINCT a.cst_id AS one, b.cst_id AS other FROM holders AS a JOIN holders AS b USING (cst_key)),
reach(cst_id, reached) AS (
    SELECT cst_id, cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL
    UNION
    SELECT cst_id, other FROM reach JOIN links ON one = reached
)
SELECT cst_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY cst_id
