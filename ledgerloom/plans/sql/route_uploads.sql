SELECT
    business_id,
    upload_timestamp,
    business_region,
    subscription_type,
    data_type,
    file_name,
    file_format,
    file_size,
    bucket_name,
    s3_key,
    CASE
        WHEN file_size > 10485760 THEN 'BatchProcessing'
        WHEN lower(data_type) IN ('sales', 'inventory', 'marketing') THEN 'Routed'
        ELSE 'Failed'
    END AS status,
    CASE status WHEN 'BatchProcessing' THEN 'batch' WHEN 'Routed' THEN lower(data_type) END AS route
FROM ({{filed_records}})
WHERE parts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY business_id, upload_timestamp
    ORDER BY received_at DESC, delivery_id DESC, record_no DESC
) = 1
