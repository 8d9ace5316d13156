WITH split AS (
    SELECT
        doc_id,
        regexp_extract_all(text, '(?s).*?(?:[.!?][\pZ\t-\r\x85]|$)')
            .list_transform(
                lambda part: regexp_replace(part, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
            )
            .list_filter(lambda part: length(part) > 1) AS parts
    FROM business_notes
)
SELECT doc_id, generate_subscripts(parts, 1)::INT AS sentence_no, unnest(parts) AS sentence
FROM split
