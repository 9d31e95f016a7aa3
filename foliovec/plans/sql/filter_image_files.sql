SELECT upload_id, filename,
    CASE WHEN regexp_matches(filename, '(?i)\.(png|jpg|jpeg|bmp|tiff|webp)$') THEN NULL
        ELSE 'Only image files are supported: .png, .jpg, .jpeg, .bmp, .tiff, .webp'
    END AS refusal,
    refusal IS NULL AS accepted
FROM distinct_uploads
WHERE route = 'image'
