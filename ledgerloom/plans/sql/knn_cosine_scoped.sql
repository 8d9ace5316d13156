WITH request AS MATERIALIZED (FROM search_requests WHERE {{vector_problem}} IS NULL),
entry AS MATERIALIZED (FROM search_entries WHERE {{vector_problem}} IS NULL),
scored AS (
    SELECT
        request_id,
        entry_id,
        list_cosine_similarity(request.embedding::DOUBLE[], entry.embedding::DOUBLE[]) AS score
    FROM request
    JOIN entry ON {{in_scope}}
)
{{ten_best_hits}}
