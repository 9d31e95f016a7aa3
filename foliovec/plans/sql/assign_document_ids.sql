SELECT upload_id,
    coalesce(u.document_id, md5('document:' || upload_id)::UUID::VARCHAR) AS document_id,
    u.document_id IS NULL AS "generated"
FROM distinct_uploads u
