WITH stored AS ({{current_objects}}),
registered AS (
    SELECT bucket_name, s3_key, arg_max(file_size, (upload_timestamp, business_id)) AS file_size
    FROM file_registry
    GROUP BY ALL
)
SELECT
    bucket_name,
    s3_key,
    CASE
        WHEN file_size IS NULL THEN 'unregistered'
        WHEN size_bytes IS NULL THEN 'missing_object'
        ELSE 'size_mismatch'
    END AS finding,
    size_bytes AS stored_size,
    file_size AS registered_size
FROM stored
FULL JOIN registered USING (bucket_name, s3_key)
WHERE size_bytes IS DISTINCT FROM file_size
