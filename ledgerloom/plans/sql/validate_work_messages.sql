WITH fields AS (
    SELECT
        delivery_id,
        TRY_CAST(body AS JSON) AS message,
        message ->> 'event_time' AS time_text,
        {{iso_instant}} AS event_time,
        TRY_CAST(regexp_extract(message ->> 'file_size', '^[+-]?\d+$') AS BIGINT) AS size
    FROM work_messages
),
checked AS (
    SELECT
        *,
        CASE
            WHEN json_type(message) = 'OBJECT' THEN list_filter(
                [
                    'bucket', 'business_region', 'company', 'data_type', 'event_time',
                    'file_format', 'file_size', 's3_key', 'status', 'subscription'
                ],
                lambda name: CASE name
                    WHEN 'event_time' THEN event_time IS NULL
                    WHEN 'file_size' THEN coalesce(size, 0) <= 0
                    ELSE coalesce(json_type(message, name), 'NULL') IN ('NULL', 'ARRAY', 'OBJECT')
                END
            )
            ELSE ['body']
        END AS errors
    FROM fields
)
SELECT
    delivery_id,
    errors = [] AS is_valid,
    errors,
    CASE WHEN is_valid THEN message ->> 'company' END AS business_id,
    CASE WHEN is_valid THEN event_time END AS upload_timestamp,
    CASE WHEN is_valid THEN message ->> 's3_key' END AS s3_key,
    CASE WHEN is_valid THEN size END AS file_size
FROM checked
