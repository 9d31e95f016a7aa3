SELECT DISTINCT run_id, page_number,
    regexp_replace(string_split(filename, '/')[-1], '(?s)^(.+)\.[^.]+$', '\1') AS stem,
    stem || '_page_' || page_number || '.npy' AS page_file,
    stem || '_metadata.json' AS manifest_file
FROM page_matrices
