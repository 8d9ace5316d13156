-- The accepted records, with what their key says about the file.
WITH accepted AS ({{accepted_records}})
SELECT
    *,
    event_time AS upload_timestamp,
    CASE WHEN s3_key LIKE '%/%/%/%/%' THEN string_split(s3_key, '/') END AS parts,
    parts[1] AS business_region,
    parts[2] AS subscription_type,
    parts[3] AS business_id,
    parts[4] AS data_type,
    parts[5] AS file_name,
    lower(regexp_extract(ltrim(file_name, '.'), '\.([^.]*)$', 1)) AS file_format
FROM accepted
