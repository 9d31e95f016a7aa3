SELECT point_id,
    CASE WHEN count(*) OVER (PARTITION BY point_id) = 2 THEN 'replaced'
        WHEN collection_name = 'pages_main' THEN 'kept'
        ELSE 'inserted'
    END AS outcome,
    if(norm > 0, list_transform(vector, lambda x: x / norm)::FLOAT[], vector) AS vector,
    document_id, filename, page_number, total_pages, file_type, tokens_per_page, embedding_dimension
FROM checked_points
WHERE collection_name IN ('pages_main', 'pages_trial') AND len(vector) = 128 AND norm IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY collection_name = 'pages_main') = 1
