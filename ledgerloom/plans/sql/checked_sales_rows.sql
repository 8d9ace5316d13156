-- Each distinct sales row with its cells trimmed and read, and the reason to reject it, if any.
WITH trimmed AS (
    SELECT
        business_id,
        upload_timestamp,
        row_no,
        file_name,
        sale_date AS raw_date,
        quantity AS raw_quantity,
        nullif(regexp_replace(
            COLUMNS('sale_date|product|price|quantity|total_sales|customer_id|payment_method'),
            '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
        ), '')
    FROM (SELECT DISTINCT * FROM raw_sales_rows)
),
parsed AS (
    SELECT
        *,
        list_filter([
            if(product IS NULL, 'Product', ''),
            if(customer_id IS NULL, 'Customer ID', ''),
            if(total_sales IS NULL, 'Total Sales', ''),
            if(quantity IS NULL, 'Quantity', ''),
            if(payment_method IS NULL, 'Payment Method', ''),
            if(price IS NULL, 'Price', ''),
            if(sale_date IS NULL, 'Date', '')
        ], lambda header: header <> '') AS missing_fields,
        list_transform([price, quantity, total_sales], lambda cell: CASE
            WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(TRY_CAST(cell AS DOUBLE))
            THEN TRY_CAST(cell AS DOUBLE)
        END) AS numbers,
        CASE
            WHEN regexp_full_match(sale_date, '\d{4}-\d\d?-\d\d?')
                THEN try_strptime(sale_date, '%Y-%m-%d')
            WHEN regexp_full_match(sale_date, '\d\d?[-/]\d\d?[-/]\d{4}')
                THEN try_strptime(sale_date, ['%d-%m-%Y', '%m/%d/%Y', '%d/%m/%Y'])
        END::DATE AS any_day,
        CASE WHEN year(any_day) > 0 THEN any_day END AS real_day
    FROM trimmed
)
SELECT
    * REPLACE (
        coalesce(numbers[1], 0) AS price,
        coalesce(numbers[2], 0) AS quantity,
        coalesce(numbers[3], 0) AS total_sales,
        real_day AS sale_date
    ),
    CASE
        WHEN missing_fields <> [] THEN 'missing_fields'
        WHEN real_day IS NULL THEN 'invalid_date'
        WHEN trunc(numbers[2]) NOT BETWEEN -2147483648 AND 2147483647 THEN 'quantity_out_of_range'
    END AS reason
FROM parsed
