WITH hashed AS (
    SELECT chunk_id, sha256(coalesce(array_to_string(sentences, ' '), '')) AS text_hash
    FROM tagged_chunks
),
newest AS (
    SELECT DISTINCT ON (text_hash) * FROM text_vectors ORDER BY embedded_at DESC, response_id DESC
)
SELECT
    chunk_id,
    text_hash,
    response_id,
    coalesce(nullif({{vector_problem}}, 'zero_vector'), 'ok') AS verdict,
    CASE WHEN verdict = 'ok' THEN embedding END AS embedding
FROM hashed
LEFT JOIN newest USING (text_hash)
