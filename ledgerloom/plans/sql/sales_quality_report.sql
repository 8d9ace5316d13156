WITH cells AS (
    SELECT
        business_id,
        upload_timestamp,
        row_no,
        missing_fields,
        count(*) OVER (PARTITION BY business_id, upload_timestamp) AS upload_rows,
        unnest([
            ('product', 'Product', true),
            ('customer_id', 'Customer ID', true),
            ('payment_method', 'Payment Method', true),
            ('price', 'Price', numbers[1] IS NOT NULL),
            ('quantity', 'Quantity', numbers[2] IS NOT NULL),
            ('total_sales', 'Total Sales', numbers[3] IS NOT NULL),
            ('sale_date', 'Date', sale_date IS NOT NULL)
        ]::STRUCT(column_name TEXT, header TEXT, is_sound BOOL)[], recursive := true)
    FROM ({{checked_sales_rows}})
)
SELECT
    business_id,
    upload_timestamp,
    column_name,
    CASE
        WHEN list_contains(missing_fields, header) THEN 'missing'
        WHEN column_name = 'sale_date' THEN 'invalid_date'
        ELSE 'invalid_number'
    END AS rule_name,
    count(*) AS violations,
    min(row_no) AS first_row_no,
    count(*) / any_value(upload_rows) AS share
FROM cells
WHERE list_contains(missing_fields, header) OR NOT is_sound
GROUP BY ALL
