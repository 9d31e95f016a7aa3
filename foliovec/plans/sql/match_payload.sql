SELECT query_id, point_id, document_id, filename, page_number, file_type
FROM search_queries JOIN points USING (collection_name)
WHERE coalesce(filter_file_type, filter_document_id) IS NOT NULL
    AND (filter_file_type IS NULL OR filter_file_type = file_type)
    AND (filter_document_id IS NULL OR filter_document_id = document_id)
