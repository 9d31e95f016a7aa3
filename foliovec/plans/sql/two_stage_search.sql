SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY late_rank)::INT AS hit_rank,
    run_id, page_number, pooled_rank AS shortlist_rank, pooled_score, late_score
FROM page_scores
WHERE pooled_rank <= 100
QUALIFY hit_rank <= 10
