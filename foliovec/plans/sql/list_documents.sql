SELECT collection_name, document_id, filename, total_pages, embedding_dimension
FROM points
WHERE document_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY collection_name, document_id ORDER BY point_id) = 1
