SELECT query_id, depth, count(*) FILTER (pooled_rank <= depth)::INT AS found,
    avg(if(pooled_rank <= depth, 1, 0)) AS recall
FROM page_scores, (VALUES (10), (100), (1000)) depths (depth)
WHERE late_rank <= 10
GROUP BY ALL
