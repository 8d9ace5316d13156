SELECT
    business_id, upload_timestamp, row_no, business_region, subscription_type,
    product, customer_id, price, trunc(quantity)::INT AS quantity, total_sales, payment_method,
    sale_date, status
FROM ({{checked_sales_rows}})
JOIN file_registry USING (business_id, upload_timestamp)
WHERE reason IS NULL
