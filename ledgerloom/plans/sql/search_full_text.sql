WITH postings AS ({{build_text_index}}),
whole AS (
    SELECT count(DISTINCT entry_id) AS entries, sum(term_count) / entries AS mean_length
    FROM postings
),
scored AS (
    SELECT
        request_id,
        entry_id,
        sum(
            ln(((SELECT entries FROM whole) + 1) / (entries_with_term + 0.5))
            * 2.2 * term_count
            / (term_count + 1.2 * (0.25 + 0.75 * entry_length / (SELECT mean_length FROM whole)))
        ) AS score
    FROM postings
    JOIN ({{query_terms}}) USING (term)
    JOIN search_requests AS request USING (request_id)
    JOIN search_entries AS entry USING (entry_id)
    WHERE {{in_scope}}
    GROUP BY request_id, entry_id
)
SELECT
    request_id,
    row_number() OVER (
        PARTITION BY request_id ORDER BY round(score, 9) DESC, entry_id
    )::INT AS hit_rank,
    entry_id,
    score
FROM scored
QUALIFY hit_rank <= 10
