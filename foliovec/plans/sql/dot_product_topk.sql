SELECT search_id,
    row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, point_id)::INT
        AS hit_rank,
    point_id, document_id, page_number, score
FROM (
    SELECT s.search_id, s.top_k, p.*,
        list_dot_product(s.vector::DOUBLE[], p.vector::DOUBLE[]) AS score
    FROM vector_searches s
    JOIN vector_collections c USING (collection_name)
    JOIN checked_points p USING (collection_name)
    WHERE c.distance = 'DOT' AND len(p.vector) = c.vector_size AND p.norm IS NOT NULL
        AND len(s.vector) = c.vector_size
        AND len(list_filter(s.vector, lambda x: isfinite(x))) = c.vector_size
        AND (s.filter_file_type IS NULL OR s.filter_file_type = p.file_type)
        AND (s.filter_document_id IS NULL OR s.filter_document_id = p.document_id)
)
QUALIFY hit_rank <= coalesce(top_k, 10)
