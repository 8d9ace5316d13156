"""Tests that range reads match whole-text reads. All texts are synthetic, and many are random."""

import codecs
import re
from itertools import groupby
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.functions.charsets import LOOKAHEAD_BYTES
from ledgerloom.functions.markup import HTML_SPANS
from ledgerloom.operators import long_texts, text_parts
from ledgerloom.operators.cleaning import CleaningConfig, clean_texts
from ledgerloom.plans import workers
from ledgerloom.sources import stores
from tests.expected import files as expected_files
from tests.support import assert_same_rows, make_timestamp, select_columns, collect_rows
from tests.test_folders import SALES, write_work_message_tables, put

MARKUP = [
    *"< > / - <b <!-- --> <script <SCRIPT> </script <style </style> &lt; &gt; &amp &#60;".split(),
    *r"{ } {\*\ \par \b1 ｛＼＊＼ uc0u12 u1234 Helvetica; ;".split(),
]
WORDS = [
    *"tea Tea TEA sold é e ́ ﬁ 中 😀 ☺ \U000104a1 . ! ?? , : ( ) \" ' Rs. rs ₹ $ dozen".split(),
    *"1 42 5678 12345 2,50,000 ,000 1/2/25 1.5 one twenty Hundred lakh crore, a@b.in".split(),
    *"PAN Number number account ac. permanent Ref: ref AB12345 TXN1 www.x.in".split(),
]
SEPARATORS = ["", " ", " ", " ", " ", "  ", "\n", "\r\n", "\xa0"]
PHRASES = [
    "Helvetica; \\par ; {\\*\\fonts a b} ; First words",
    "before <!-- a long <b> comment --> after <script a> if (a > b) </script  > end <i unclosed",
    "pay 25000000 , 2,50,00,000 ₹ now and Rs 1,20,000 then 123456 1,23,456 more",
    "my PAN 中 Number is 1234 5678 9012 or Ref AB12345 or +91 98765 43210 today",
    "we sold two hundred thousand and five crore twenty lakh for ₹1.5 ☺ crore",
    f"&#{'0' * 20}65; is a letter, and &#{'1' * 5000}; is none",
    "spam " * 40 + '( so " it goes ) . next one ! ends',
    "e<b a c>́ \\ab{\\*\\x y z}cd " + "17 " * 30,
]


def nonsense(seed):
    rng = Random(seed)
    vocab = rng.sample(WORDS, 12) + rng.sample(MARKUP, rng.choice([0, 2, 9]))
    return "".join(
        rng.choice(vocab) + rng.choice(SEPARATORS) for _ in range(rng.randint(0, 70))
    )


def split_into_parts(spark, texts):
    """Split each text into fixed-length parts, varying the part length between texts."""
    rows = [
        (file_id, start, text[start : start + length])
        for file_id, text in enumerate(texts)
        for length in [file_id % 23 + 1]
        for start in range(0, len(text) + 1, length)
    ]
    return spark.createDataFrame(rows, "file long, part long, text string")


def joined(parts_df):
    files = groupby(sorted(parts_df.collect()), lambda part: part.file)
    return ["".join(part.text for part in file_parts) for _, file_parts in files]


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(st.sampled_from([*MARKUP[:12], "a", " ", " a"]), max_size=25).map("".join)
)
def test_html_span_removal_by_part_matches_whole_text(text):
    html_pattern = (
        r"(?is)<!--.*?-->|<(script|style)(?=[\s/>])[^>]*>.*?</\1\s*>|<[a-z/!?][^>]*>"
    )
    parts = re.split("(?= [^ >])", text)
    fields = ("still_open", "unclosed")
    outlines = [
        [dict(zip(fields, state)) for state in HTML_SPANS.outline(part)]
        for part in parts
    ]
    parts_with_context = zip(parts, HTML_SPANS.surroundings(outlines))
    actual = "".join(
        HTML_SPANS.remove(part, *context) for part, context in parts_with_context
    )
    assert actual == re.sub(html_pattern, "", text)


def test_decoding_by_byte_range_matches_whole_text(spark):
    rng, text = Random(1), "a﻿é€😀﻿😀b"
    boms = [b"", codecs.BOM_UTF8, codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE]
    contents = [text.encode(), "café ".encode() * 9 + b"\x80", boms[1] + text.encode()]
    contents += [boms[2] + text.encode("utf-16le"), boms[3] + text.encode("utf-16be")]
    edge_case_bytes = b"a\x80\x9f\xbf\xc3\xd8\xdc\xe2\xf0\xff"
    contents += [
        bom + bytes(rng.choices(edge_case_bytes, k=n))
        for bom in boms
        for n in range(1, 30)
    ]
    files = [(content, size) for content in contents for size in (1, 2, 3, 4, 7)]
    ranges = [
        (file_id, content[start : start + size + LOOKAHEAD_BYTES], start, size)
        for file_id, (content, size) in enumerate(files)
        for start in range(0, len(content), size)
    ]
    schema = "number long, content binary, range_start long, range_bytes int"
    decoded = joined(long_texts.decode_parts(spark.createDataFrame(ranges, schema)))
    assert decoded == [
        expected_files.decode_content(content)[1] for content, _ in files
    ]


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "cleaning",
    [
        CleaningConfig(),
        CleaningConfig(mask_pii=True),
        CleaningConfig(False, mark_emoji=True),
    ],
)
def test_cleaning_by_part_matches_whole_text(spark, cleaning):
    texts = [
        *(phrase for phrase in PHRASES for _ in range(23)),
        *map(nonsense, range(1500)),
    ]
    expected_df = clean_texts(
        spark.createDataFrame(enumerate(texts), ["file", "text"]), cleaning
    )
    expected = [row["clean_text"] for row in collect_rows(expected_df.orderBy("file"))]
    actual = joined(long_texts.clean_parts(split_into_parts(spark, texts), cleaning))
    assert len(actual) == len(texts)
    assert not [
        result for result in zip(texts, actual, expected) if result[1] != result[2]
    ]


@pytest.mark.concurrent
@pytest.mark.parametrize("size, overlap", [(7, 2), (5, 4), (3, 0)])
def test_token_windows_across_parts_match_whole_text(spark, size, overlap):
    tokens_by_file = [[str(n) for n in range(count)] for count in range(70)]
    parts_df = split_into_parts(spark, map(" ".join, tokens_by_file))
    expected = (
        {
            "file": file_id,
            "batch_id": batch_id,
            "window": " ".join(tokens[start : start + size]),
        }
        for file_id, tokens in enumerate(tokens_by_file)
        for batch_id, start in enumerate(range(0, len(tokens), size - overlap), 1)
    )
    assert_same_rows(
        long_texts.build_token_windows(parts_df, None, size, overlap), expected
    )


def test_part_size_is_bounded_without_safe_split_point(spark, monkeypatch):
    monkeypatch.setattr(text_parts, "LONGEST_STRETCH_BYTES", 100)
    texts = ["some words " + "x" * 5000 + " and more"] * 23
    parts_df = text_parts.realign_parts(split_into_parts(spark, texts), "(?<=.)(?= )")
    assert joined(parts_df) == texts
    assert parts_df.agg(F.max(F.length("text"))).first()[0] < 100 + 2 * 23


@pytest.mark.parametrize("in_folder", [True, False])
def test_index_text_files_reads_long_files_by_range(
    spark, odd, tmp_path, monkeypatch, in_folder
):
    monkeypatch.setattr(stores, "RANGE_BYTES", 301)
    text = " ".join(
        [*PHRASES, *(note["text"] or "" for note in odd.business_notes)] * 2
    )
    contents = [
        text.encode(encoding, "ignore")
        for encoding in ("utf-8", "utf-16", "windows-1252")
    ]
    contents += [b"A short one.", b"<!-- nothing to keep " * 99 + b"-->"]
    files = {f"{SALES}/{n}.txt": content for n, content in enumerate(contents)}
    metadata = {
        "bucket_name": "main",
        "last_modified": make_timestamp(),
        "size_bytes": 1,
    }
    objects = [
        metadata | {"object_id": n, "s3_key": key, "content": content}
        for n, (key, content) in enumerate(files.items())
    ]
    inputs = {"stored_objects": objects, "word_lexicon": odd.word_lexicon}
    tables = write_work_message_tables(tmp_path / "input", files, **inputs)
    columns = "upload_timestamp batch_id"
    if in_folder:
        options = put(tmp_path / "store", files) | {"subwords": True}
        processed_files = expected_files.worked_files(tables)
        expected = [
            chunk
            for f in processed_files
            for chunk in expected_files.build_subword_chunks(tables, f)
        ]
    else:
        options, expected = {}, list(expected_files.index_text_files(tables))
    assert len(expected) > 10
    chunks_df = workers.index_text_files(spark, tables.path, **options)
    expected_rows = (
        select_columns(chunk, f"{columns} sentences") for chunk in expected
    )
    assert_same_rows(chunks_df.select(*columns.split(), "sentences"), expected_rows)
