SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start, collection_name, route,
    count(*) AS upload_count,
    count(*) FILTER (document_id IS NULL) AS unnamed_uploads,
    sum(coalesce(octet_length(content), 0))::BIGINT AS content_bytes,
    max(coalesce(octet_length(content), 0)) AS largest_bytes
FROM distinct_uploads
GROUP BY ALL
