WITH steps AS (
    SELECT
        (business_id, upload_timestamp) AS file,
        lag(new_status, 1, status) OVER (
            PARTITION BY business_id, upload_timestamp ORDER BY updated_at, update_id
        ) AS from_status,
        new_status AS to_status
    FROM (SELECT DISTINCT * FROM status_updates)
    JOIN file_registry USING (business_id, upload_timestamp)
)
SELECT
    from_status,
    to_status,
    count(*) AS transitions,
    count(DISTINCT file) AS files,
    from_status = 'Received' AND to_status IN ('Routed', 'BatchProcessing', 'Failed')
        OR from_status IN ('Routed', 'BatchProcessing')
        AND to_status IN ('Processed', 'Partially Processed', 'Failed') AS allowed
FROM steps
GROUP BY from_status, to_status
