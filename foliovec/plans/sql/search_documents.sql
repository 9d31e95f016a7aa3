WITH best_pages AS (
    SELECT * FROM point_scores
    WHERE in_collection AND document_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY query_id, document_id ORDER BY round(score, 6) DESC, point_id
    )
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, point_id)::INT
        AS hit_rank,
    document_id, point_id, page_number, score
FROM best_pages
QUALIFY hit_rank <= 10
