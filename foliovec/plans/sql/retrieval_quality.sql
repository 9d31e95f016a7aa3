WITH gains AS (
    SELECT query_id, late_rank, pooled_rank, max(grade) AS gain
    FROM relevance_labels JOIN page_scores USING (query_id, run_id, page_number)
    WHERE grade > 0
    GROUP BY ALL
),
ranked AS (
    SELECT query_id, method, gain, if(method = 'late', late_rank, pooled_rank) AS place,
        row_number() OVER (PARTITION BY query_id, method ORDER BY gain DESC) AS best_place
    FROM gains, (VALUES ('pooled'), ('late')) methods (method)
)
SELECT query_id, method,
    sum(if(place <= 10, gain / log2(place + 1), 0))
        / sum(if(best_place <= 10, gain / log2(best_place + 1), 0)) AS ndcg,
    avg(if(place <= 10, 1, 0)) AS recall,
    max(if(place <= 10, 1 / place, 0)) AS reciprocal_rank
FROM ranked
GROUP BY ALL
