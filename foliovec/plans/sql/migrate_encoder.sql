WITH whole AS (
    SELECT run_id, min(document_id) AS document_id, min(filename) AS filename,
        min(encoder) AS encoder
    FROM checked_pages p
    GROUP BY run_id
    HAVING count(fault) = 0
        AND count(DISTINCT (p.document_id, p.filename, p.encoder, total_pages)) = 1
        AND list(page_number ORDER BY page_number) = range(1, min(total_pages) + 1)
), files AS (
    SELECT max(run_id) FILTER (encoder = 'enc-a') AS old_run,
        max(run_id) FILTER (encoder = 'enc-b') AS new_run
    FROM whole
    GROUP BY document_id, filename
)
SELECT document_id, filename, page_number, run_id, encoder,
    if(new_run IS NULL, 'pending', if(old_run IS NULL, 'added', 'migrated')) AS state, vector
FROM files
JOIN whole ON run_id = coalesce(new_run, old_run)
JOIN page_vectors USING (run_id)
