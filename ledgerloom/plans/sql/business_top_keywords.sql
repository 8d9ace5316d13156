WITH per_entry AS (
    SELECT business_id, entry_id, lower(pair.keyword) AS keyword, max(pair.score) AS score
    FROM (SELECT *, unnest(indexed_metadata.ranked_keywords) AS pair FROM search_entries)
    WHERE pair.keyword IS NOT NULL AND isfinite(pair.score)
    GROUP BY ALL
)
SELECT
    business_id,
    row_number() OVER (
        PARTITION BY business_id ORDER BY round(sum(score), 6) DESC, keyword
    )::INT AS keyword_rank,
    keyword,
    count(*) AS entries,
    sum(score) AS weight
FROM per_entry
GROUP BY business_id, keyword
QUALIFY keyword_rank <= 20
