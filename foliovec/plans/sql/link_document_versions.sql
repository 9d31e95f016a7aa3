WITH RECURSIVE holders AS (
    SELECT * FROM (
        SELECT DISTINCT collection_name, vector, document_id
        FROM checked_points
        WHERE document_id IS NOT NULL AND norm > 0
    )
    QUALIFY count(*) OVER (PARTITION BY collection_name, vector) <= 20
),
links AS (
    SELECT DISTINCT collection_name, a.document_id AS near, b.document_id AS far
    FROM holders a JOIN holders b USING (collection_name, vector)
),
reachable (collection_name, document_id, kin) AS (
    SELECT collection_name, document_id, document_id FROM points WHERE document_id IS NOT NULL
    UNION
    SELECT r.collection_name, r.document_id, l.far
    FROM reachable r JOIN links l ON l.collection_name = r.collection_name AND l.near = r.kin
)
SELECT collection_name, document_id, min(kin) AS family_id, count(*) AS family_size
FROM reachable
GROUP BY ALL
