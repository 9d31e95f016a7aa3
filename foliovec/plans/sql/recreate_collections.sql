WITH counted AS (
    SELECT *,
        (SELECT count(*) FROM points p WHERE p.collection_name = c.collection_name) AS held,
        (
            SELECT count(DISTINCT point_id) FROM checked_writes w
            WHERE w.collection_name = c.collection_name AND len(vector) = 128 AND norm IS NOT NULL
        ) AS fitting
    FROM vector_collections c
)
SELECT collection_name, c.vector_size <> 128 AND fitting > 0 AS recreated,
    if(recreated, 128, c.vector_size) AS vector_size,
    if(recreated, 'COSINE', c.distance) AS distance,
    if(recreated, held, 0) AS dropped_points, if(recreated, fitting, held) AS total_vectors
FROM counted c
