SELECT collection_name, dimension_index, count(*) AS point_count, min(cell) AS min_value,
    max(cell) AS max_value, avg(cell) AS mean_value, stddev_pop(cell) AS std_value
FROM (
    SELECT collection_name, (generate_subscripts(vector, 1) - 1)::INT AS dimension_index,
        unnest(vector)::DOUBLE AS cell
    FROM checked_points JOIN vector_collections USING (collection_name)
    WHERE len(vector) = vector_size AND norm IS NOT NULL
)
GROUP BY ALL
