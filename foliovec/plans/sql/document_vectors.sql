WITH means AS (
    SELECT collection_name, document_id, place, count(*) AS point_count, avg(cell) AS mean
    FROM (
        SELECT *, generate_subscripts(vector, 1) AS place, unnest(vector)::DOUBLE AS cell
        FROM checked_points
        WHERE document_id IS NOT NULL AND len(vector) = 128 AND norm IS NOT NULL
    )
    GROUP BY ALL
),
pooled AS (
    SELECT collection_name, document_id, point_count, list(mean ORDER BY place) AS mean_vector,
        sqrt(sum(mean * mean)) AS norm
    FROM means
    GROUP BY ALL
)
SELECT collection_name, document_id, point_count,
    list_transform(mean_vector, lambda x: if(norm > 0, x / norm, x))::FLOAT[] AS vector
FROM pooled
