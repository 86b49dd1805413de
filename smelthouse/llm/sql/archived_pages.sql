-- What an archive of all pages holds: of equal payloads of 1000 bytes or more, only the last page's is stored.
SELECT page_id, payload_bytes, payload_digest,
       if(stored_by = page_id, 'response', 'revisit') AS record_type,
       nullif(stored_by, page_id) AS refers_to
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS stored_by
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
