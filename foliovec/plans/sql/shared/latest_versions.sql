-- The last version of each point, ignoring deletes.
SELECT * FROM point_versions
QUALIFY 1 = row_number() OVER (
    PARTITION BY collection_name, point_id ORDER BY written_at DESC NULLS LAST, write_id DESC
)
