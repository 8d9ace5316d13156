-- The records of the storage notifications in which every record is sound.
WITH listed AS (
    SELECT
        delivery_id,
        received_at,
        unnest(records) AS record,
        generate_subscripts(records, 1)::INT AS record_no
    FROM (SELECT *, TRY_CAST(body AS JSON) -> '$.Records[*]' AS records FROM upload_messages)
),
flat AS (
    SELECT
        * EXCLUDE (record),
        record ->> 'eventTime' AS time_text,
        {{iso_instant}} AS event_time,
        record ->> 'eventName' AS event_name,
        record ->> '$.s3.bucket.name' AS bucket_name,
        record ->> '$.s3.object.key' AS s3_key,
        TRY_CAST(regexp_extract(record ->> '$.s3.object.size', '^[+-]?\d+$') AS BIGINT)
            AS file_size,
        record ->> '$.s3.object.versionId' AS version_id,
        json_type(record, [
            '$.eventVersion', '$.eventSource', '$.awsRegion', '$.eventName', '$.s3.bucket.name',
            '$.s3.bucket.arn', '$.s3.object.key', '$.s3.object.eTag', '$.s3.object.sequencer'
        ]) = repeat(['VARCHAR'], 9) AS has_strings
    FROM listed
)
SELECT *
FROM flat
QUALIFY bool_and(has_strings IS TRUE AND event_time IS NOT NULL AND file_size IS NOT NULL)
    OVER (PARTITION BY delivery_id)
