SELECT query_id, late_rank AS hit_rank, run_id, page_number, document_id, late_score AS score
FROM page_scores
WHERE late_rank <= 10
