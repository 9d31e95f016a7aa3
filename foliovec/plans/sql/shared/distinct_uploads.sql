-- Each upload once.
SELECT DISTINCT ON (upload_id) * FROM uploads
