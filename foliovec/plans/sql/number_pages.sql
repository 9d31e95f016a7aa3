SELECT raster_id, scan_id,
    row_number() OVER (PARTITION BY scan_id ORDER BY sheet_order NULLS LAST, raster_id)::INT
        AS page_number,
    count(*) OVER (PARTITION BY scan_id)::INT AS total_pages
FROM page_rasters
