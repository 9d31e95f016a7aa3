SELECT collection_name, point_id, norm,
    CASE WHEN norm > 0 THEN list_transform(vector, lambda x: x / norm)::FLOAT[]
        WHEN norm = 0 THEN vector
    END AS unit_vector
FROM checked_points JOIN vector_collections USING (collection_name)
WHERE distance = 'COSINE'
