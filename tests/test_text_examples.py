"""Example-based tests for text processing rules. All identifiers and addresses are synthetic."""

import pytest
from pyspark.sql.functions import col

from ledgerloom.functions import number_words, sensitive, tidying, vocabulary
from ledgerloom.operators import chunking, mentions, privacy
from ledgerloom.operators.cleaning import (
    MARKUP_STEPS,
    CleaningConfig,
    apply_steps,
    clean_texts,
)
from ledgerloom.plans import annotation
from tests.expected import annotation as expected_annotation
from tests.support import assert_same_rows


def create_texts_df(spark, *texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id int, text string"
    ).coalesce(1)


@pytest.mark.parametrize(
    "steps, examples",
    [
        (
            MARKUP_STEPS,
            {
                "a&amp;lt;b": "a&lt;b",
                "1 < 2 <b>x</b><SCRIPT>a<b>c</script><!-- > --> <i": "1 < 2 x <i",
                "<style>open <!-- too> ２５ ㎏": "open  25 kg",
                r"{\rtf1{\f0{Helvetica;}}; menu2024 u8377}": "menu2024 ",
            },
        ),
        (
            [vocabulary.normalize_currency, vocabulary.spell_out_units],
            {
                "Rs.500 Rs. 500 20 USD dollars.5": "₹500 ₹. 500 20 $ $.5",
                "5kg 3 PCS 1 dozen ékg 𝐀kg": "5kg 3 pieces 1 12 units ékg 𝐀kg",
            },
        ),
        (
            [vocabulary.expand_abbreviations],
            {
                "Ac.12 s/o KYC": "account12 son of know your customer",
                "gst to gst@ac.example": "goods and services tax to gst@ac.example",
            },
        ),
        (
            [tidying.tidy_figures_and_marks],
            {
                "25000000 2,50,00,000 ₹ by 1/2/24": "₹25000000 by <DATE>",
                "wow!!! café?!\n ok..": "wow ! caf?! ok.",
            },
        ),
        (
            [number_words.words_to_numbers],
            {
                "₹15 crore, ten thousand": "₹150000000 10000",
                "two hundred thousand": "200000",
                "twenty five or five.": "20 5 or five.",
                "a million or zero hundred": "a million or 0",
                "71.555 hundred": "7155",
                "9" * 50 + ".5 lakh": "9" * 50 + "50000",
            },
        ),
        (
            [tidying.polish_sentences],
            {
                "hi Hi THERE . ok": "Hi there. Ok",
                'you you, ( a ) " b "': 'You you, (a)"b"',
                " ": "",
            },
        ),
        (
            [sensitive.mask_pii],
            {
                "PAN ZZZZZ1234Z id 0000 1111 2222": "PAN <PAN> id <AADHAAR>",
                "ref AB1234, ref please, a.b@c.example": "Ref: <REF_NO>, ref please, <EMAIL>",
            },
        ),
    ],
)
def test_individual_cleaning_steps(spark, steps, examples):
    result_df = apply_steps(create_texts_df(spark, *examples), steps, "text", "result")
    assert dict(result_df.select("text", "result").collect()) == examples


@pytest.mark.parametrize(
    "cleaning, raw, clean",
    [
        (
            CleaningConfig(),
            "<b>GST</b> amt: Rs.15 lakh!!! due due 1/2/25",
            "Goods and services tax amount: ₹1500000! Due <date>",
        ),
        (
            CleaningConfig(mask_pii=True),
            "PAN ZZZZZ1234Z paid TXN42!!",
            "Permanent account number <PAN> paid <TXN_ID>!",
        ),
        (
            CleaningConfig(convert_numbers=False, mark_emoji=True),
            "two lakh 📦🚚",
            "Two lakh <emoji>",
        ),
    ],
)
def test_full_cleaning_pipeline(spark, cleaning, raw, clean):
    assert (
        clean_texts(create_texts_df(spark, raw), cleaning).first().clean_text == clean
    )


def test_extra_patterns_are_redacted_first(spark):
    row = privacy.redact_texts(
        create_texts_df(spark, "pin 000-12-3456, 192.0.2.1"), [r"pin \d+"]
    ).first()
    assert row.redacted_text == "<REDACTED>-12-3456, <REDACTED>"
    assert row.pattern_counts == [1, 0, 0, 0, 0, 1, 0, 0, 0]


@pytest.mark.parametrize("size, overlap", [(1, 0), (5, 4), (7, 2)])
def test_chunking_with_custom_size_and_overlap(spark, odd, size, overlap):
    chunks_df = annotation.chunk_notes(spark, odd.path, size=size, overlap=overlap)
    assert_same_rows(chunks_df, expected_annotation.chunk_notes(odd, size, overlap))


def test_overlap_must_be_smaller_than_chunk_size(spark):
    with pytest.raises(ValueError):
        chunking.token_chunks(create_texts_df(spark, "a b"), size=2, overlap=2)


def test_long_number_phrase_converts_without_precision_loss(spark):
    phrase = "ninety " * 20_000 + "hundred thousand lakh million crore billion one"
    (digits,) = (
        create_texts_df(spark, phrase)
        .select(number_words.words_to_numbers(col("text")))
        .first()
    )
    assert int(digits) == 90 * 20_000 * 10**32 + 1


def test_long_repetitive_texts_do_not_cause_stack_overflow(spark):
    """The inputs are deliberately pathological, chosen to trigger regex recursion."""
    fragments = r'QUJD|12,|123,|1|a.|one |!| |<|<!--|gst.|{\*\a|"'.split("|")
    texts_df = create_texts_df(
        spark,
        *(f"₹12345 1,{fragment * 30_000}" for fragment in fragments),
        "QUJD" * 30_000,
    )
    assert (
        len(clean_texts(texts_df, CleaningConfig(mask_pii=True)).collect())
        == len(fragments) + 1
    )
    assert privacy.redact_texts(texts_df).collect()[-1].redacted_text == "<REDACTED>"
    assert len(mentions.extract_money_mentions(texts_df).collect()) == len(fragments)
    assert len(
        mentions.extract_pattern_entities(texts_df, ["doc_id"]).collect()
    ) == len(fragments)
