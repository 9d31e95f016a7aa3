-- The manifest of each run whose pages are all sound.
SELECT
    run_id,
    regexp_replace(
        string_split(arg_min(filename, page_number), '/')[-1], '(?s)^(.+)\.[^.]+$', '\1'
    ) AS pdf_name,
    count(*)::INT AS total_pages,
    arg_min([tokens, dimension], page_number) AS embedding_shape,
    arg_min(device, page_number) AS device,
    list({'page': page_number, 'stats': stats} ORDER BY page_number) AS pages,
    count(*) * arg_min(tokens, page_number) AS total_embeddings
FROM pooled_pages
WHERE run_id NOT IN (SELECT run_id FROM checked_pages WHERE NOT is_sound)
GROUP BY run_id
