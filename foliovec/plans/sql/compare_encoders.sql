WITH latest AS MATERIALIZED (
    SELECT * FROM pooled_pages
    WHERE fault IS NULL AND (list_min(mean_token) <> 0 OR list_max(mean_token) <> 0)
    QUALIFY run_id = max(run_id) OVER (PARTITION BY document_id, filename, page_number, encoder)
)
SELECT document_id, filename, page_number, a.run_id AS old_run_id, b.run_id AS new_run_id,
    list_cosine_similarity(a.mean_token, b.mean_token) AS similarity
FROM latest a JOIN latest b USING (document_id, filename, page_number)
WHERE a.encoder = 'enc-a' AND b.encoder = 'enc-b'
