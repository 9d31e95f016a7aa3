SELECT run_id, pdf_name, total_pages, embedding_shape[1] AS tokens, total_embeddings
FROM sound_runs
