SELECT
    business_id,
    upload_timestamp,
    count(*) AS rows_read,
    count(*) FILTER (reason = 'missing_fields') AS rows_skipped,
    count(*) FILTER (reason <> 'missing_fields') AS rows_failed,
    count(*) FILTER (reason IS NULL) AS rows_stored,
    CASE
        WHEN rows_skipped = rows_read THEN 'Skipped'
        WHEN rows_failed = 0 THEN 'Processed'
        ELSE 'Partially Processed'
    END AS status
FROM ({{checked_sales_rows}})
GROUP BY business_id, upload_timestamp
