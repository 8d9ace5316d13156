SELECT entry_id, business_id, {{vector_problem}} AS problem, len(embedding)::INT AS dimension
FROM search_entries
WHERE problem IS NOT NULL
