SELECT run_id,
    CASE WHEN count(fault) > 0 THEN 'failed'
        WHEN count(*) = max(total_pages)
            AND list(page_number ORDER BY page_number) = range(1, count(*) + 1) THEN 'complete'
        ELSE 'waiting'
    END AS status,
    max(total_pages) AS expected_pages,
    count(*) AS received_pages,
    if(status = 'complete', max(embedded_at), NULL) AS completed_at,
    if(status = 'complete', count(*), 0) AS stored_points
FROM checked_pages
GROUP BY run_id
