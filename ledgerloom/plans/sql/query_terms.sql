-- The distinct terms of each saved search.
SELECT DISTINCT request_id, lower(unnest(regexp_extract_all(query_text, '[\pL\pM\pN]+'))) AS term
FROM search_requests
