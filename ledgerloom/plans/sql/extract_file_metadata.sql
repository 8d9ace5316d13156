SELECT
    delivery_id,
    record_no,
    s3_key,
    upload_timestamp,
    business_region,
    subscription_type,
    business_id,
    data_type,
    file_name,
    file_format,
    CASE WHEN parts IS NULL THEN 'S3_PATH_FORMAT_ERROR' END AS error_code
FROM ({{filed_records}})
