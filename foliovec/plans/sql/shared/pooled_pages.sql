-- Sound pages with their mean token and the statistics of their cells.
SELECT
    *,
    list_transform(
        range(1, dimension + 1),
        lambda d: list_avg(list_transform(embeddings, lambda t: t[d]::DOUBLE))
    ) AS mean_token,
    {
        'min': list_min(flatten(embeddings)::DOUBLE[]),
        'max': list_max(flatten(embeddings)::DOUBLE[]),
        'mean': list_avg(flatten(embeddings)::DOUBLE[]),
        'std': list_stddev_pop(flatten(embeddings)::DOUBLE[])
    } AS stats
FROM checked_pages
WHERE is_sound
