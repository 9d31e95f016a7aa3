SELECT run_id, page_number, p.tokens, p.dimension, p.stats.min AS min_value,
    p.stats.max AS max_value, p.stats.mean AS mean_value, p.stats.std AS std_value
FROM checked_pages LEFT JOIN pooled_pages p USING (run_id, page_number)
