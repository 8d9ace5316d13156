WITH latest AS ({{latest_updates}})
SELECT
    business_id,
    upload_timestamp,
    file.status AS old_status,
    new_status AS requested_status,
    CASE WHEN file.status IS NOT NULL THEN coalesce(new_status, file.status) END AS status,
    coalesce(updates, 0) AS updates,
    CASE
        WHEN file.status IS NULL THEN 'not_found'
        WHEN new_status IS NULL THEN 'untouched'
        ELSE 'applied'
    END AS outcome
FROM file_registry AS file
FULL JOIN latest USING (business_id, upload_timestamp)
