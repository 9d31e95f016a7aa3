WITH q AS MATERIALIZED (
    SELECT * FROM usable_queries WHERE list_min(mean_token) <> 0 OR list_max(mean_token) <> 0
),
w AS MATERIALIZED (SELECT * FROM checked_writes WHERE len(vector) = 128 AND norm > 0)
SELECT query_id, write_id, point_id, document_id,
    list_cosine_similarity(mean_token, vector::DOUBLE[]) AS score
FROM q JOIN w USING (collection_name)
WHERE (filter_file_type IS NULL OR filter_file_type = file_type)
    AND (filter_document_id IS NULL OR filter_document_id = document_id)
    AND round(score, 6) >= 0.65
