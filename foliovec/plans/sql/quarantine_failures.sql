SELECT run_id,
    min(page_number) FILTER (fault IS NOT NULL) AS first_bad_page,
    arg_min(fault, page_number) FILTER (fault IS NOT NULL) AS reason,
    count(fault) AS bad_pages,
    count(*) AS withheld_pages
FROM checked_pages
GROUP BY run_id
HAVING count(fault) > 0
