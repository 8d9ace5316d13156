SELECT
    CASE
        WHEN regexp_matches(s3_key, '^(guntur|hyderabad|vizag)/(free|basic|pro)/')
        THEN array_to_string(string_split(s3_key, '/')[:2], '-') || '-file-processing-queue'
        ELSE 'unassigned'
    END AS queue_name,
    count(*) AS records,
    count(DISTINCT (bucket_name, s3_key)) AS objects,
    sum(file_size)::BIGINT AS total_bytes
FROM ({{accepted_records}})
WHERE starts_with(event_name, 'ObjectCreated:')
GROUP BY ALL
