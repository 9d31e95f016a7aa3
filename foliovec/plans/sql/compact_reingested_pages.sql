SELECT collection_name, min(point_id) AS point_id, document_id, filename, page_number,
    count(*) - 1 AS copies_removed
FROM points
WHERE document_id IS NOT NULL AND filename IS NOT NULL AND page_number IS NOT NULL
GROUP BY collection_name, document_id, filename, page_number, vector
UNION ALL
SELECT collection_name, point_id, document_id, filename, page_number, 0
FROM points
WHERE document_id IS NULL OR filename IS NULL OR page_number IS NULL
