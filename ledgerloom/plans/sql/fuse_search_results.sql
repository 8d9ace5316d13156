WITH hits AS (
    SELECT 'vector' AS retriever, * FROM ({{knn_cosine_scoped}})
    UNION ALL BY NAME
    SELECT 'full_text' AS retriever, * FROM ({{search_full_text}})
    UNION ALL BY NAME
    SELECT 'keywords' AS retriever, * FROM ({{search_ranked_keywords}})
),
best AS (
    SELECT
        request_id,
        retriever,
        coalesce(array_to_string(sentences, ' '), '') AS text,
        min(entry_id) AS entry_id,
        min(hit_rank) AS best_rank
    FROM hits
    JOIN search_entries USING (entry_id)
    GROUP BY ALL
),
merged AS (
    SELECT
        request_id,
        min(entry_id) AS entry_id,
        sum(1 / (60 + best_rank)) AS score,
        count(*)::INT AS retrievers
    FROM best
    GROUP BY request_id, text
)
SELECT
    request_id,
    row_number() OVER (
        PARTITION BY request_id ORDER BY round(score, 12) DESC, entry_id
    )::INT AS hit_rank,
    entry_id,
    score,
    retrievers
FROM merged
QUALIFY hit_rank <= 10
