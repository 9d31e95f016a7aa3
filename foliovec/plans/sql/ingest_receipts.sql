SELECT run_id,
    arg_max(document_id, page_number) AS document_id,
    arg_max(filename, page_number) AS filename,
    count(*)::INT AS total_pages,
    128 AS embedding_dimension,
    arg_max(tokens, page_number) AS tokens_per_page,
    CASE WHEN arg_max(file_type, page_number) = 'image' THEN 'Successfully ingested image'
        ELSE 'Successfully ingested PDF with ' || count(*) || ' pages'
    END AS message
FROM checked_pages
GROUP BY run_id
HAVING count(fault) = 0
