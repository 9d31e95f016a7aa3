WITH contents AS (
    SELECT document_id,
        count(*) FILTER (collection_name = 'pages_main') AS in_main,
        count(*) FILTER (collection_name = 'pages_archive') AS in_archive
    FROM points
    WHERE document_id IS NOT NULL AND collection_name IN ('pages_main', 'pages_archive')
    GROUP BY document_id, page_number, vector
)
SELECT document_id,
    CASE WHEN sum(in_archive) = 0 THEN 'only_main'
        WHEN sum(in_main) = 0 THEN 'only_archive'
        WHEN bool_and(in_main > 0 AND in_archive > 0) THEN 'same'
        ELSE 'different'
    END AS status,
    sum(in_main)::BIGINT AS main_points,
    sum(in_archive)::BIGINT AS archive_points,
    count(*) FILTER (in_archive = 0) AS only_main_pages,
    count(*) FILTER (in_main = 0) AS only_archive_pages
FROM contents
GROUP BY document_id
