-- The points left after all writes and deletes.
SELECT * FROM latest_versions v
WHERE NOT EXISTS (
    SELECT 1 FROM delete_requests d
    WHERE d.collection_name = v.collection_name
        AND d.document_id = v.document_id
        AND (v.written_at IS NULL OR d.requested_at >= v.written_at)
)
