SELECT run_id, status, 'enc-a' AS collection_encoder,
    if(status = 'stored', pages, 0) AS stored_points,
    if(status = 'stored', vector, NULL) AS last_vector
FROM (
    SELECT run_id, count(*) AS pages, max(page_number) AS page_number,
        CASE
            WHEN bool_or(encoder <> 'enc-a') THEN 'wrong_encoder'
            WHEN count(fault) > 0 THEN 'bad_page'
            ELSE 'stored'
        END AS status
    FROM checked_pages
    GROUP BY run_id
)
LEFT JOIN page_vectors USING (run_id, page_number)
