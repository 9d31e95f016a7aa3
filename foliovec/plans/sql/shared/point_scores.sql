-- The cosine of every query with every point, where both have one.
WITH q AS MATERIALIZED (
    SELECT * FROM usable_queries WHERE list_min(mean_token) <> 0 OR list_max(mean_token) <> 0
),
p AS MATERIALIZED (SELECT * FROM checked_points WHERE len(vector) = 128 AND norm > 0)
SELECT
    q.query_id,
    q.top_k,
    p.* EXCLUDE (vector),
    p.collection_name = q.collection_name AS in_collection,
    (q.filter_file_type IS NULL OR q.filter_file_type = p.file_type)
        AND (q.filter_document_id IS NULL OR q.filter_document_id = p.document_id) AS in_filter,
    list_cosine_similarity(q.mean_token, p.vector::DOUBLE[]) AS score
FROM q, p
