-- The column time_text as an instant, in UTC unless it has an offset.
CASE
    WHEN regexp_full_match(
        time_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?'
    )
    THEN TRY_CAST(
        time_text.replace(',', '.')
            .regexp_replace('^(.{16})([^:]|$)', '\1:00\2')
            .regexp_replace('^(.{19}[.\d]*)$', '\1Z')
        AS TIMESTAMPTZ
    )
END
