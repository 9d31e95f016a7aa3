SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, point_id)::INT
        AS hit_rank,
    point_id, document_id, page_number, score
FROM point_scores
WHERE in_collection AND in_filter
QUALIFY hit_rank <= coalesce(top_k, 10)
