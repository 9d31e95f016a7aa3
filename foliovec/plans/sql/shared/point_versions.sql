-- Every version that a point has had: from the snapshot (null time) or from a valid write.
SELECT *, NULL::BIGINT AS write_id FROM checked_points
UNION ALL BY NAME
SELECT * EXCLUDE (vector_size, distance, reason) FROM checked_writes WHERE reason IS NULL
