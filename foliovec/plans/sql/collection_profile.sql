WITH kinds AS (
    SELECT *, CASE WHEN file_type IN ('pdf', 'image') THEN file_type ELSE 'other' END AS kind
    FROM points
    UNION ALL SELECT *, 'all' FROM points
)
SELECT collection_name, kind, count(*) AS point_count,
    count(DISTINCT document_id) AS document_count,
    max(document_points) AS largest_document,
    coalesce(sum(tokens_per_page), 0)::BIGINT AS token_count,
    sum(4 * len(vector))::BIGINT AS vector_bytes,
    coalesce(sum(4 * len(vector) * tokens_per_page), 0)::BIGINT AS unpooled_bytes
FROM (
    SELECT *, count(document_id) OVER (PARTITION BY collection_name, kind, document_id)
        AS document_points
    FROM kinds
)
GROUP BY ALL
