WITH norms AS (
    SELECT
        token.word.regexp_replace('^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
            .regexp_replace('[^\pL\pN_\pZ\t-\r\x85]', '', 'g')
            .lower() AS norm,
        count(*) AS occurrences,
        count(DISTINCT chunk_id) AS chunks
    FROM (SELECT chunk_id, unnest(tokens) AS token FROM tagged_chunks)
    WHERE token.word IS NOT NULL
    GROUP BY ALL
)
SELECT
    norms.*,
    CASE
        WHEN is_stopword THEN 'stopword'
        WHEN length(norm) < 3 THEN 'short'
        WHEN list_bool_or([contains(norm, repeat(c, 3)) FOR c IN string_split(norm, '')])
            THEN 'repeated'
        WHEN regexp_full_match(norm, '\p{Nd}+') THEN 'digits'
    END AS noise_reason
FROM norms
LEFT JOIN word_lexicon ON term = norm
