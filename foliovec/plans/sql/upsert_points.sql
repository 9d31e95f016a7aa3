SELECT v.collection_name, v.point_id,
    CASE WHEN v.write_id IS NULL THEN 'kept'
        WHEN p.point_id IS NULL THEN 'inserted'
        ELSE 'replaced'
    END AS outcome,
    CASE WHEN c.distance = 'COSINE' AND v.norm > 0
        THEN list_transform(v.vector, lambda x: x / v.norm)::FLOAT[]
        ELSE v.vector
    END AS vector,
    v.document_id, v.filename, v.page_number, v.total_pages, v.file_type, v.tokens_per_page,
    v.embedding_dimension
FROM latest_versions v
LEFT JOIN points p ON p.collection_name = v.collection_name AND p.point_id = v.point_id
LEFT JOIN vector_collections c ON c.collection_name = v.collection_name
