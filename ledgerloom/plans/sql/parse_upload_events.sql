WITH accepted AS ({{accepted_records}})
SELECT
    delivery_id,
    coalesce(record_no, 0) AS record_no,
    event_time,
    event_name,
    bucket_name,
    s3_key,
    file_size,
    version_id,
    CASE
        WHEN NOT json_valid(body) THEN 'S3_JSON_DECODE_ERROR'
        WHEN accepted.record_no IS NULL THEN 'S3_EVENT_VALIDATION_ERROR'
    END AS error_code
FROM upload_messages
LEFT JOIN accepted USING (delivery_id)
