WITH live AS ({{expire_registry_rows}}),
latest AS ({{latest_updates}}),
announced AS (
    SELECT DISTINCT business_id, upload_timestamp, is_valid FROM ({{validate_work_messages}})
)
SELECT
    business_id,
    upload_timestamp,
    s3_key,
    coalesce(new_status, status) AS status,
    coalesce(updated_at, upload_timestamp) AS last_activity,
    coalesce(is_valid, false) AS has_work_message
FROM live
LEFT JOIN latest USING (business_id, upload_timestamp)
LEFT JOIN announced USING (business_id, upload_timestamp)
WHERE coalesce(new_status, live.status) IN ('Received', 'Routed', 'BatchProcessing')
    AND last_activity < TIMESTAMPTZ '2025-03-28 00:00:00+00'
