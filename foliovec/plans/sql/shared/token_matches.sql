-- For each query token and usable page, the page token with the greatest dot product.
WITH q AS MATERIALIZED (
    SELECT query_id, generate_subscripts(embeddings, 1) - 1 AS query_token,
        unnest(embeddings)::DOUBLE[] AS token
    FROM usable_queries
),
p AS MATERIALIZED (
    SELECT run_id, page_number, generate_subscripts(embeddings, 1) - 1 AS page_token,
        unnest(embeddings)::DOUBLE[] AS token
    FROM checked_pages
    WHERE fault IS NULL
)
SELECT
    query_id, query_token, run_id, page_number,
    arg_max(page_token, (product, -page_token)) AS page_token,
    max(product) AS similarity
FROM (SELECT * EXCLUDE (token), list_dot_product(q.token, p.token) AS product FROM q, p)
GROUP BY ALL
