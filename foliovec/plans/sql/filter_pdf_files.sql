SELECT upload_id, filename,
    CASE WHEN lower(filename) LIKE '%.pdf' THEN NULL ELSE 'Only PDF files are supported' END
        AS refusal,
    refusal IS NULL AS accepted
FROM distinct_uploads
WHERE route = 'pdf'
