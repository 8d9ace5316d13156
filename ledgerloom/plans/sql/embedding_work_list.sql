SELECT
    text_hash,
    length(array_to_string(sentences, ' '))::INT AS n_chars,
    count(*) AS chunks,
    count(DISTINCT business_id) AS businesses,
    min(chunk_id) AS first_chunk_id,
    verdict <> 'ok' AS needs_embedding
FROM tagged_chunks
JOIN ({{attach_embeddings}}) USING (chunk_id)
WHERE n_chars > 0
GROUP BY ALL
