SELECT
    business_id,
    upload_timestamp,
    s3_key,
    status,
    ttl - epoch(TIMESTAMPTZ '2025-04-01 00:00:00+00')::BIGINT AS seconds_left
FROM file_registry
WHERE ttl IS NULL OR seconds_left > 0
