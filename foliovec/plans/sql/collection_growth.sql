WITH spans AS (
    SELECT collection_name, point_id, document_id, written_at, write_id,
        lead(written_at) OVER (
            PARTITION BY collection_name, point_id ORDER BY written_at NULLS FIRST, write_id
        ) AS next_write
    FROM point_versions
),
fates AS (
    SELECT *, (
        SELECT min(requested_at) FROM delete_requests d
        WHERE d.collection_name = s.collection_name AND d.document_id = s.document_id
            AND coalesce(d.requested_at >= s.written_at, true)
            AND coalesce(d.requested_at < s.next_write, true)
    ) AS removed_at
    FROM spans s
),
happenings AS (
    SELECT collection_name, written_at AS moment,
        CASE WHEN lag(removed_at IS NULL) OVER (
            PARTITION BY collection_name, point_id ORDER BY written_at NULLS FIRST, write_id
        ) THEN 'replaced' ELSE 'inserted' END AS kind
    FROM fates
    UNION ALL SELECT collection_name, removed_at, 'removed' FROM fates
    UNION ALL SELECT collection_name, requested_at, 'requested' FROM delete_requests
),
daily AS (
    SELECT collection_name, make_timestamp(epoch_us(moment))::DATE AS change_day,
        count(*) FILTER (kind = 'inserted') AS inserted,
        count(*) FILTER (kind = 'replaced') AS replaced,
        count(*) FILTER (kind = 'removed') AS removed
    FROM happenings SEMI JOIN vector_collections USING (collection_name)
    WHERE moment IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    (SELECT count(*) FROM points p WHERE p.collection_name = daily.collection_name)
        + sum(inserted - removed) OVER (PARTITION BY collection_name ORDER BY change_day)::BIGINT
        AS total_vectors
FROM daily
