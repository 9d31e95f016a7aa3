SELECT collection_name, point_id, vector, document_id, filename, page_number, total_pages,
    file_type, tokens_per_page, embedding_dimension
FROM points
