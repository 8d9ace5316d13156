-- The newest version of each stored key.
SELECT *
FROM stored_objects
QUALIFY row_number() OVER (
    PARTITION BY bucket_name, s3_key ORDER BY last_modified DESC, object_id DESC
) = 1
