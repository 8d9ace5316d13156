"""Check that the dictionaries contain exactly the expected entries and that each one is applied."""

from ledgerloom.functions import number_words, sensitive, vocabulary
from ledgerloom.operators import column_aliases, keywords
from ledgerloom.operators.cleaning import apply_steps
from ledgerloom.plans import annotation, queues
from tests.expected import dictionaries as stated
from tests.support import Tables, make_timestamp, collect_rows


def test_dictionaries_match_expected_entries():
    for module, names in {
        vocabulary: "CURRENCIES UNITS ABBREVIATIONS",
        number_words: "SMALL_WORDS MULTIPLIER_ZEROS",
        sensitive: "SENSITIVE_KEYS",
        keywords: "ENTITY_SCORES TAG_SCORES",
    }.items():
        for name in names.split():
            assert getattr(module, name) == getattr(stated, name)
    for data_type, fields in column_aliases.DECLARED_FIELDS.items():
        headers = [
            header for field in fields for header in (field.name, *field.synonyms)
        ]
        assert headers == list(stated.HEADER_TO_FIELD[data_type])


def test_every_dictionary_term_is_normalized(spark):
    numbers = {word: str(value) for word, value in stated.SMALL_WORDS.items()}
    numbers |= {
        f"3 {word}": "3" + "0" * zeros
        for word, zeros in stated.MULTIPLIER_ZEROS.items()
    }
    for step, examples in {
        vocabulary.normalize_currency: stated.CURRENCIES,
        vocabulary.spell_out_units: stated.UNITS,
        vocabulary.expand_abbreviations: stated.ABBREVIATIONS,
        number_words.words_to_numbers: numbers,
    }.items():
        texts_df = spark.createDataFrame(
            [(word, word.upper()) for word in examples], ["word", "text"]
        )
        assert dict(apply_steps(texts_df, [step], "text", "text").collect()) == examples


def test_every_sensitive_key_is_redacted(spark, tmp_path):
    attributes = [(name, "x") for name in [*stated.SENSITIVE_KEYS, "Name"]]
    message = {
        "delivery_id": 1,
        "received_at": make_timestamp(),
        "message_attributes": attributes,
    }
    tables = Tables.write(tmp_path, upload_messages=[message])
    rows = collect_rows(
        queues.redact_message_attributes(spark, tables.path).orderBy("attr_no")
    )
    assert [row["attr_value"] for row in rows] == ["<REDACTED>"] * 19 + ["x"]


def test_every_header_maps_to_expected_field(spark):
    for data_type, header_to_field in stated.HEADER_TO_FIELD.items():
        content = ",".join(header_to_field).encode()
        file_df = spark.createDataFrame(
            [(data_type, content)], ["data_type", "content"]
        )
        mapped_df = column_aliases.map_headers_to_fields(file_df)
        assert (
            dict(mapped_df.select("header", "field_name").collect()) == header_to_field
        )


def test_every_label_maps_to_expected_group_and_score(spark, tmp_path):
    entity_scores = stated.ENTITY_SCORES | {"EVENT": ("entities", 0.5)}
    chunk = {
        "chunk_id": 1,
        "entities": [(label, label, 1, 1) for label in entity_scores],
        "tokens": [(tag, tag) for tag in [*stated.TAG_SCORES, "VERB"]],
    }
    tables = Tables.write(tmp_path, tagged_chunks=[chunk], word_lexicon=[])
    (row,) = collect_rows(annotation.keyword_metadata(spark, tables.path))
    scores = {pair["keyword"]: pair["score"] for pair in row["ranked_keywords"]}
    groups = keywords.KEYWORD_GROUPS
    actual = {word: (group, scores[word]) for group in groups for word in row[group]}
    assert actual == entity_scores | stated.TAG_SCORES
