WITH offers AS (
    SELECT run_id, count(*) AS pages, max(embedded_at) AS offered_at,
        if(count(fault) = 0 AND count(DISTINCT encoder) = 1, min(encoder), NULL) AS sound_encoder
    FROM checked_pages
    GROUP BY run_id
), judged AS (
    SELECT *,
        first_value(sound_encoder IGNORE NULLS) OVER (
            turns ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS encoder_before,
        first_value(sound_encoder IGNORE NULLS) OVER (
            turns ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS collection_encoder,
        CASE
            WHEN sound_encoder IS NULL THEN 'bad_run'
            WHEN sound_encoder <> encoder_before THEN 'wrong_encoder'
            ELSE 'stored'
        END AS status,
        if(status = 'stored', pages, 0) AS stored_points
    FROM offers
    WINDOW turns AS (ORDER BY offered_at, run_id)
)
SELECT run_id, status, encoder_before, collection_encoder, stored_points,
    (sum(stored_points) OVER ()
        + (SELECT count(*) FROM points WHERE collection_name = 'pages_main'))::BIGINT
        AS total_vectors
FROM judged
