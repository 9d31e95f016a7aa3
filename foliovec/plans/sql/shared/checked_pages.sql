-- Each page once, with its fault for a 128-wide collection and whether it is sound at any width.
SELECT *, coalesce(fault, 'wrong_dimension') = 'wrong_dimension' AND dimension > 0 AS is_sound
FROM (
    SELECT DISTINCT ON (run_id, page_number)
        *,
        len(embeddings)::INT AS tokens,
        len(embeddings[1])::INT AS dimension,
        CASE
            WHEN coalesce(len(embeddings), 0) = 0 THEN 'missing'
            WHEN len(list_filter(embeddings, lambda t: len(t) = len(embeddings[1])))
                < len(embeddings) THEN 'ragged'
            WHEN len(list_filter(flatten(embeddings), lambda x: isfinite(x)))
                < len(flatten(embeddings)) THEN 'not_finite'
            WHEN len(embeddings[1]) <> 128 THEN 'wrong_dimension'
        END AS fault
    FROM page_matrices
)
