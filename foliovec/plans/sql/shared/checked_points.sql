-- Points with the Euclidean length of their vector, which is null unless all values are finite.
SELECT
    *,
    CASE WHEN len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
        THEN sqrt(coalesce(list_sum(list_transform(vector, lambda x: x::DOUBLE * x)), 0))
    END AS norm
FROM points
