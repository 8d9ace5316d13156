SELECT
    business_region || '/' || subscription_type AS region_tier,
    row_number() OVER (PARTITION BY region_tier ORDER BY upload_timestamp, business_id) AS seq_no,
    business_id,
    upload_timestamp,
    s3_key,
    status
FROM file_registry
