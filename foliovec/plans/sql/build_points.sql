SELECT run_id, md5('run:' || run_id || ':' || page_number)::UUID::VARCHAR AS point_id,
    list_transform(mean_token, lambda x: if(norm > 0, x / norm, x))::FLOAT[] AS vector,
    document_id, filename, page_number, total_pages, file_type, tokens AS tokens_per_page,
    dimension AS embedding_dimension
FROM (SELECT *, sqrt(list_dot_product(mean_token, mean_token)) AS norm FROM pooled_pages)
WHERE run_id NOT IN (SELECT run_id FROM checked_pages WHERE fault IS NOT NULL)
