WITH declared AS (
    SELECT *,
        greatest(0, max(total_pages) OVER (PARTITION BY collection_name, document_id, filename))
            AS declared_pages,
        coalesce(page_number BETWEEN 1 AND declared_pages, false) AS in_range
    FROM points
    WHERE document_id IS NOT NULL AND filename IS NOT NULL
)
SELECT collection_name, document_id, filename, count(*) AS point_count, declared_pages,
    count(DISTINCT total_pages) AS declared_variants,
    declared_pages - count(DISTINCT page_number) FILTER (in_range) AS missing_pages,
    count(*) FILTER (NOT in_range) AS stray_points,
    count(*) FILTER (in_range) - count(DISTINCT page_number) FILTER (in_range) AS surplus_points,
    missing_pages + stray_points + surplus_points = 0 AND declared_variants = 1 AS is_whole
FROM declared
GROUP BY collection_name, document_id, filename, declared_pages
