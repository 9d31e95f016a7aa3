SELECT collection_name, count(point_id) AS total_vectors, vector_size AS vector_dimension,
    distance AS distance_metric
FROM vector_collections LEFT JOIN points USING (collection_name)
GROUP BY ALL
