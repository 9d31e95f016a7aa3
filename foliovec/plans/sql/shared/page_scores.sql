-- The late and pooled score of every query with every usable page, and the page's rank by each.
WITH late AS (
    SELECT query_id, run_id, page_number, sum(similarity) AS late_score
    FROM token_matches
    GROUP BY ALL
),
q AS MATERIALIZED (SELECT query_id, mean_token AS x FROM usable_queries),
p AS MATERIALIZED (
    SELECT run_id, page_number, document_id, mean_token AS y FROM pooled_pages WHERE fault IS NULL
),
pooled AS (
    SELECT query_id, run_id, page_number, document_id,
        sqrt(list_dot_product(x, x) * list_dot_product(y, y)) AS lengths,
        if(lengths > 0, list_dot_product(x, y) / lengths, 0) AS pooled_score
    FROM q, p
)
SELECT
    *,
    row_number() OVER (
        PARTITION BY query_id ORDER BY round(late_score, 6) DESC, run_id, page_number
    )::INT AS late_rank,
    row_number() OVER (
        PARTITION BY query_id ORDER BY round(pooled_score, 6) DESC, run_id, page_number
    )::INT AS pooled_rank
FROM late JOIN pooled USING (query_id, run_id, page_number)
