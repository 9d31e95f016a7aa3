SELECT collection_name, point_id, field_name, if(is_null, 'missing', 'invalid') AS problem
FROM points, LATERAL (
    VALUES ('document_id', document_id IS NULL, false),
        ('filename', filename IS NULL, false),
        ('page_number', page_number IS NULL, page_number < 1 OR page_number > total_pages),
        ('total_pages', total_pages IS NULL, total_pages < 1),
        ('file_type', file_type IS NULL, file_type NOT IN ('pdf', 'image')),
        ('tokens_per_page', tokens_per_page IS NULL, tokens_per_page < 1),
        ('embedding_dimension', embedding_dimension IS NULL, embedding_dimension <> len(vector))
) fields (field_name, is_null, is_invalid)
WHERE is_null OR is_invalid
