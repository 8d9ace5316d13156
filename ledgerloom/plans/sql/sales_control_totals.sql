SELECT
    business_id,
    date_trunc('month', sale_date)::DATE AS sale_month,
    count(*) AS records,
    sum(quantity)::BIGINT AS units,
    sum(total_sales) AS total_sales,
    count(DISTINCT customer_id) AS customers,
    count(*) FILTER (total_sales = 0) AS zero_totals,
    count(*) FILTER (abs(price * quantity - total_sales) > 0.005) AS mismatches
FROM ({{upsert_sales_records}})
GROUP BY ALL
