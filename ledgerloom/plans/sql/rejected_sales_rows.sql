SELECT business_id, upload_timestamp, row_no, reason, missing_fields, raw_date, raw_quantity
FROM ({{checked_sales_rows}})
WHERE reason IS NOT NULL
