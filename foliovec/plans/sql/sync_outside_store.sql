WITH before AS (
    SELECT collection_name, point_id, struct_pack(vector, document_id, filename, page_number,
        total_pages, file_type, tokens_per_page, embedding_dimension) AS was
    FROM points
), after AS (
    SELECT collection_name, point_id, struct_pack(vector, document_id, filename, page_number,
        total_pages, file_type, tokens_per_page, embedding_dimension) AS held
    FROM current_points
)
SELECT collection_name, point_id,
    CASE
        WHEN was IS NULL THEN 'inserted'
        WHEN held IS NULL THEN 'removed'
        WHEN held IS DISTINCT FROM was THEN 'replaced'
        ELSE 'kept'
    END AS action,
    vector_size, distance, held.*
FROM before
FULL JOIN after USING (collection_name, point_id)
JOIN vector_collections USING (collection_name)
