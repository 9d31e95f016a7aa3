SELECT * EXCLUDE (total_embeddings) FROM sound_runs
