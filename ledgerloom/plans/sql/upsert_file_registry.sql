WITH incoming AS (
    SELECT * EXCLUDE (route) REPLACE ('Received' AS status) FROM ({{route_uploads}})
)
SELECT *, 'kept' AS change_kind
FROM file_registry
ANTI JOIN incoming USING (business_id, upload_timestamp)
UNION ALL BY NAME
SELECT incoming.*, if(known.status IS NULL, 'inserted', 'replaced') AS change_kind
FROM incoming
LEFT JOIN file_registry AS known USING (business_id, upload_timestamp)
