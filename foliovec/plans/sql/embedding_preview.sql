SELECT run_id, page_number, list_transform(embeddings[:3], lambda t: t[:10]) AS token_preview,
    mean_token[:20]::FLOAT[] AS pooled_preview
FROM pooled_pages
