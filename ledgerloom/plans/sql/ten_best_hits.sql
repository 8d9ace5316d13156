-- The ten best rows of each request in scored.
SELECT
    request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY score DESC, entry_id)::INT AS hit_rank,
    entry_id,
    score
FROM scored
QUALIFY hit_rank <= 10
