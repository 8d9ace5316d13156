WITH starts AS (
    SELECT doc_id, tokens, unnest(range(0, len(tokens), 462)) AS skipped
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\pZ\t-\r\x85]+') AS tokens FROM business_notes)
)
SELECT
    doc_id,
    (skipped // 462 + 1)::INT AS batch_id,
    least(512, len(tokens) - skipped)::INT AS token_count,
    array_to_string(tokens[skipped + 1:skipped + 512], ' ') AS chunk_text
FROM starts
