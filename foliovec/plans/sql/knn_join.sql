SELECT query_id,
    row_number() OVER (
        PARTITION BY query_id ORDER BY round(score, 6) DESC, collection_name, point_id
    )::INT AS hit_rank,
    collection_name, point_id, document_id, page_number, score
FROM point_scores
QUALIFY hit_rank <= 10
