WITH occurrences AS (
    SELECT
        entry_id,
        lower(unnest(terms)) AS term,
        generate_subscripts(terms, 1)::INT AS place,
        len(terms)::INT AS entry_length
    FROM (
        SELECT
            entry_id,
            regexp_extract_all(array_to_string(sentences, ' '), '[\pL\pM\pN]+') AS terms
        FROM search_entries
    )
)
SELECT
    term,
    entry_id,
    count(*)::INT AS term_count,
    list(place ORDER BY place) AS positions,
    entry_length,
    count(*) OVER (PARTITION BY term) AS entries_with_term
FROM occurrences
GROUP BY term, entry_id, entry_length
