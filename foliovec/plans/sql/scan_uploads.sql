SELECT * EXCLUDE (content), octet_length(content) AS content_bytes,
    sha256(content) AS content_sha256
FROM distinct_uploads
