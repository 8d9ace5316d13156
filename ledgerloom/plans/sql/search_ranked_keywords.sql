WITH request AS (
    FROM search_requests
    JOIN (SELECT request_id, list(term) AS asked FROM ({{query_terms}}) GROUP BY ALL)
    USING (request_id)
),
entry AS (
    SELECT *, [lower(run) FOR run IN regexp_extract_all(pair.keyword, '[\pL\pM\pN]+')] AS terms
    FROM (SELECT *, unnest(indexed_metadata.ranked_keywords) AS pair FROM search_entries)
    WHERE NOT isnan(pair.score)
)
SELECT
    request_id,
    row_number() OVER (
        PARTITION BY request_id ORDER BY max(pair.score) DESC, count(*) DESC, entry_id
    )::INT AS hit_rank,
    entry_id,
    max(pair.score) AS score,
    count(*)::INT AS matched_keywords
FROM request
JOIN entry ON {{in_scope}}
WHERE list_has_any(asked, terms) AND (min_score IS NULL OR pair.score >= min_score)
GROUP BY request_id, entry_id
QUALIFY hit_rank <= 10
