WITH words AS (
    SELECT
        chunk_id,
        lower(unnest(regexp_extract_all(array_to_string(sentences, ' '), '\pL+'))) AS term
    FROM tagged_chunks
),
means AS (
    SELECT chunk_id, count(polarity)::INT AS scored_words, coalesce(avg(polarity), 0) AS polarity
    FROM tagged_chunks
    LEFT JOIN words USING (chunk_id)
    LEFT JOIN word_lexicon USING (term)
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN round(polarity, 12) > 0.2 THEN 'Positive'
        WHEN round(polarity, 12) < -0.2 THEN 'Negative'
        ELSE 'Neutral'
    END AS sentiment
FROM means
