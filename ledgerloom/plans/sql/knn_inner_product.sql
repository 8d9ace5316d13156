WITH request AS MATERIALIZED (
    FROM search_requests WHERE nullif({{vector_problem}}, 'zero_vector') IS NULL
),
entry AS MATERIALIZED (
    FROM search_entries WHERE nullif({{vector_problem}}, 'zero_vector') IS NULL
),
scored AS (
    SELECT
        request_id,
        entry_id,
        list_inner_product(request.embedding::DOUBLE[], entry.embedding::DOUBLE[]) AS score
    FROM request, entry
)
{{ten_best_hits}}
