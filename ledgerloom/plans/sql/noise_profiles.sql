WITH tokens AS (
    SELECT *, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM tagged_chunks
),
frequent AS (
    SELECT business_id, lower(token.word) AS word
    FROM tokens
    WHERE length(token.word) >= 3 AND token.pos IS DISTINCT FROM 'PUNCT'
    GROUP BY business_id, word
    QUALIFY row_number() OVER (
        PARTITION BY business_id
        ORDER BY count(*) DESC, min((upload_timestamp, batch_id, chunk_id, place))
    ) <= 50
),
kept AS (
    SELECT * FROM frequent
    EXCEPT
    SELECT business_id, regexp_replace(lower(entity.text), '[^\pL\pN_\pZ\t-\r\x85]', '', 'g')
    FROM (SELECT business_id, unnest(entities) AS entity FROM tagged_chunks)
)
SELECT
    business_id,
    TIMESTAMPTZ '2025-04-01 00:00:00+00' AS last_updated,
    coalesce(list(word ORDER BY word) FILTER (word IS NOT NULL), []) AS noise_words
FROM (SELECT DISTINCT business_id FROM tagged_chunks)
LEFT JOIN kept USING (business_id)
GROUP BY business_id
