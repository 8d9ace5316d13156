WITH asked AS ({{query_terms}}),
sharing AS (SELECT request_id, entry_id FROM ({{build_text_index}}) JOIN asked USING (term)),
facets AS (
    SELECT
        request_id,
        entry_id,
        unnest((
            [
                ('business_region', entry.business_region),
                ('subscription_type', entry.subscription_type),
                ('data_type', entry.data_type),
                ('sentiment', entry.sentiment_analysis.sentiment)
            ]
            || [('location', place) FOR place IN coalesce(entry.indexed_metadata.locations, [])]
        )::STRUCT(facet TEXT, facet_value TEXT)[], recursive := true)
    FROM search_requests AS request
    JOIN search_entries AS entry ON {{in_scope}}
    WHERE request_id NOT IN (SELECT request_id FROM asked)
        OR (request_id, entry_id) IN (SELECT (request_id, entry_id) FROM sharing)
)
SELECT request_id, facet, facet_value, count(DISTINCT entry_id) AS entries
FROM facets
WHERE facet_value IS NOT NULL
GROUP BY ALL
