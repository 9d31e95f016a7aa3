WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY collection_name ORDER BY point_id) - 1 AS place
    FROM points
)
SELECT p.collection_name, p.point_id, p.place // 10000 + 1 AS batch_number,
    (p.place % 10000 + 1)::INT AS place_in_batch, c.point_id AS after_id,
    p.document_id, p.filename, p.page_number
FROM numbered p
LEFT JOIN numbered c
    ON c.collection_name = p.collection_name AND c.place = p.place - p.place % 10000 - 1
