SELECT query_id, query_token::INT AS query_token, run_id, page_number,
    page_token::INT AS page_token, similarity
FROM token_matches JOIN page_scores USING (query_id, run_id, page_number)
WHERE late_rank = 1
