SELECT
    business_id, file_name, row_no, upload_timestamp,
    product, customer_id, price, trunc(quantity)::INT AS quantity, total_sales, payment_method,
    sale_date, count(*) OVER line AS writes
FROM ({{checked_sales_rows}})
WHERE reason IS NULL
WINDOW line AS (PARTITION BY business_id, file_name, row_no)
QUALIFY upload_timestamp = max(upload_timestamp) OVER line
