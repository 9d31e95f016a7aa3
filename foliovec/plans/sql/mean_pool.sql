SELECT run_id, page_number, mean_token::FLOAT[] AS avg_embedding FROM pooled_pages
