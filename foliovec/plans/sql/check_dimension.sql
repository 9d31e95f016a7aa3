SELECT write_id, collection_name, reason, vector_size AS expected_dim,
    len(vector)::INT AS actual_dim,
    CASE WHEN reason = 'wrong_dimension'
        THEN 'expected dim: ' || vector_size || ', got ' || len(vector)
    END AS detail
FROM checked_writes
WHERE reason IS NOT NULL
