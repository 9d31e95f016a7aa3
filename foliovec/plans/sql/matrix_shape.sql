SELECT run_id, page_number, if(is_sound, tokens, NULL) AS tokens,
    if(is_sound, dimension, NULL) AS dimension
FROM checked_pages
