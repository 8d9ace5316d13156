SELECT
    doc_id,
    regexp_replace(text, '[^\pL\pN_\pZ\t-\r\x85.,!?$₹:;''/"@-]', '', 'g') AS stripped_text,
    regexp_replace(text, '[\x{10000}-\x{10FFFF}]+', '<EMOJI>', 'g') AS marked_text,
    len(regexp_extract_all(text, '[\x{10000}-\x{10FFFF}]+'))::INT AS emoji_runs
FROM business_notes
