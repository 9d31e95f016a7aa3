SELECT request_id, collection_name, document_id,
    'Document ' || document_id || ' deleted successfully' AS message,
    CASE WHEN turn > 1 THEN 0 ELSE (
        SELECT count(*) FROM points p
        WHERE p.collection_name = d.collection_name AND p.document_id = d.document_id
    ) END AS removed_points
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY collection_name, document_id ORDER BY requested_at, request_id
    ) AS turn
    FROM (SELECT DISTINCT * FROM delete_requests)
) d
