WITH current AS ({{current_objects}})
SELECT
    version.bucket_name,
    array_to_string(string_split(version.s3_key, '/')[:depth] || [''], '/') AS prefix,
    depth::INT AS depth,
    count(current.object_id) AS objects,
    sum(current.size_bytes)::BIGINT AS current_bytes,
    count(*) AS versions,
    sum(version.size_bytes)::BIGINT AS all_bytes,
    max(version.last_modified) AS last_modified
FROM stored_objects AS version
LEFT JOIN current USING (object_id)
JOIN range(5) AS depths (depth) ON depth < len(string_split(version.s3_key, '/'))
GROUP BY ALL
