-- The mean token of each sound page, at unit length unless it is zero.
SELECT run_id, page_number,
    list_transform(mean_token, lambda x: if(norm > 0, x / norm, x))::FLOAT[] AS vector
FROM (SELECT *, sqrt(list_dot_product(mean_token, mean_token)) AS norm FROM pooled_pages)
