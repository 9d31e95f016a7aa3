WITH named AS (
    SELECT upload_id,
        translate(
            coalesce(regexp_extract(string_split(filename, '/')[-1], '(?s)^.+(\.[^.]+)$', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS suffix
    FROM distinct_uploads
),
known (suffix, file_type, mime_type) AS (
    VALUES ('.pdf', 'pdf', 'application/pdf'), ('.png', 'image', 'image/png'),
        ('.jpg', 'image', 'image/jpeg'), ('.jpeg', 'image', 'image/jpeg'),
        ('.bmp', 'image', 'image/bmp'), ('.tiff', 'image', 'image/tiff'),
        ('.webp', 'image', 'image/webp')
)
SELECT upload_id, suffix, coalesce(file_type, 'unsupported') AS file_type,
    coalesce(mime_type, 'application/octet-stream') AS mime_type
FROM named LEFT JOIN known USING (suffix)
