SELECT
    business_id,
    lower(file_format) AS file_type,
    count(*) AS files,
    sum(file_size)::BIGINT AS total_bytes,
    min(upload_timestamp) AS first_upload,
    max(upload_timestamp) AS last_upload,
    arg_max(s3_key, upload_timestamp) AS latest_key,
    arg_max(status, upload_timestamp) AS latest_status
FROM file_registry
GROUP BY ALL
