WITH written AS (
    SELECT DISTINCT ON (collection_name, point_id) collection_name, document_id
    FROM (FROM points UNION ALL BY NAME FROM checked_writes WHERE reason IS NULL)
    ORDER BY written_at DESC NULLS LAST, write_id DESC
), held AS (
    SELECT collection_name, 'loaded' AS stage FROM points
    UNION ALL SELECT collection_name, 'written' FROM written
    UNION ALL SELECT collection_name, 'deleted'
    FROM written ANTI JOIN delete_requests USING (collection_name, document_id)
)
SELECT collection_name, stage, count(held.stage) AS total_vectors,
    vector_size AS vector_dimension, distance AS distance_metric
FROM (SELECT *, unnest(['loaded', 'written', 'deleted']) AS stage FROM vector_collections)
LEFT JOIN held USING (collection_name, stage)
GROUP BY ALL
