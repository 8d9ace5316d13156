-- The first thing wrong with the column embedding.
CASE
    WHEN coalesce(len(embedding), 0) = 0 THEN 'missing'
    WHEN NOT list_bool_and([isfinite(x) IS TRUE FOR x IN embedding]) THEN 'invalid_values'
    WHEN len(embedding) <> 64 THEN 'wrong_dimension'
    WHEN list_bool_and([x = 0 FOR x IN embedding]) THEN 'zero_vector'
END
