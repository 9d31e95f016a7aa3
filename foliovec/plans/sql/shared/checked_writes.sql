-- Each write once, with the length of its vector and the reason to refuse it, if there is one.
SELECT
    *,
    CASE
        WHEN vector_size IS NULL THEN 'unknown_collection'
        WHEN vector IS NULL THEN 'no_vector'
        WHEN len(vector) <> vector_size THEN 'wrong_dimension'
        WHEN norm IS NULL THEN 'not_finite'
    END AS reason
FROM (
    SELECT DISTINCT ON (write_id)
        *,
        CASE WHEN len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
            THEN sqrt(coalesce(list_sum(list_transform(vector, lambda x: x::DOUBLE * x)), 0))
        END AS norm
    FROM point_writes
)
LEFT JOIN vector_collections USING (collection_name)
