SELECT upload_id, content_sha256,
    CASE WHEN document_id IS NOT NULL THEN lag(upload_id) OVER history END AS previous_upload_id,
    CASE WHEN previous_upload_id IS NULL THEN 'first'
        WHEN lag(content_sha256) OVER history = content_sha256 THEN 'unchanged'
        ELSE 'changed'
    END AS state
FROM (SELECT *, sha256(coalesce(content, ''::BLOB)) AS content_sha256 FROM distinct_uploads)
WINDOW history AS (PARTITION BY collection_name, document_id ORDER BY received_at, upload_id)
