SELECT query_id, point_id, document_id, page_number, score
FROM point_scores
WHERE in_collection AND in_filter AND round(score, 6) >= 0.65
