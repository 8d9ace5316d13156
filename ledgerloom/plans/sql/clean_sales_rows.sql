SELECT
    business_id, upload_timestamp, row_no,
    product, customer_id, price, quantity, total_sales, payment_method, sale_date
FROM ({{checked_sales_rows}})
WHERE missing_fields = []
