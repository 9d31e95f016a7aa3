-- Queries of finite 128-wide tokens, with their mean token.
SELECT
    *,
    list_transform(
        range(1, 129), lambda d: list_avg(list_transform(embeddings, lambda t: t[d]::DOUBLE))
    ) AS mean_token
FROM search_queries
WHERE len(embeddings) > 0
    AND len(embeddings) = len(list_filter(
        embeddings, lambda t: len(t) = 128 AND len(list_filter(t, lambda x: isfinite(x))) = 128
    ))
