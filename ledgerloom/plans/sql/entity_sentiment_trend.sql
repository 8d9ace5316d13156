WITH mentions AS (
    SELECT
        business_id,
        unnest(list_distinct(indexed_metadata.entities)) AS entity,
        date_trunc('month', make_timestamp(epoch_us(indexed_at)))::DATE AS month_start,
        sentiment_analysis.*
    FROM search_entries
)
SELECT
    business_id,
    entity,
    month_start,
    count(*) AS mentions,
    count(*) FILTER (sentiment = 'Positive') AS positive,
    count(*) FILTER (sentiment = 'Negative') AS negative,
    CASE
        WHEN abs(avg(polarity) FILTER (isfinite(polarity))) <= 1e-12 THEN 0
        ELSE avg(polarity) FILTER (isfinite(polarity))
    END AS mean_polarity
FROM mentions
GROUP BY ALL
