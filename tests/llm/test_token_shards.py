import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer, normalizers

from ledgerloom.llm import stream_vbyte, tokenizing
from ledgerloom.llm.queries import token_files
from ledgerloom.llm.token_shards import (
    decode_shard,
    read_token_shards,
    write_token_shards,
)
from tests.llm.corpora import (
    create_corpus_df,
    make_documents,
    make_edge_case_rows,
    prose,
    read_table_rows,
)
from tests.support import assert_same_rows, select_columns, collect_rows


def get_vocabulary_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_sequentially(rows, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    start = 0
    for row in sorted(rows, key=lambda row: (row["doc_id"] is not None, row["doc_id"])):
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        packed = np.array(ids, "<u4").tobytes()
        yield {
            "doc_id": row["doc_id"],
            "start": start,
            "n_tokens": len(ids),
            "ids": packed,
        }
        start += len(ids)


def test_stream_vbyte_encodes_known_example():
    control, data = stream_vbyte.encode(
        np.array([1, 0x0102, 0x010203, 0x01020304, 255])
    )
    assert control == bytes([0b11_10_01_00, 0])
    assert data == bytes([1, 2, 1, 3, 2, 1, 4, 3, 2, 1, 255, 0, 0, 0])


@given(st.lists(st.integers(0, 2**32 - 1)))
def test_stream_vbyte_round_trip(numbers):
    decoded = stream_vbyte.decode(*stream_vbyte.encode(np.array(numbers, np.uint32)))
    assert decoded.tolist() == numbers + [0] * (-len(numbers) % 4)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_shard_round_trip_matches_tokenizer_for_edge_cases(spark, output_dir, name):
    rows = make_edge_case_rows() + make_documents(map(prose, range(20)))
    write_token_shards(
        create_corpus_df(spark, rows),
        output_dir,
        get_vocabulary_path(name),
        block_bytes=500,
    )
    expected = encode_sequentially(rows, get_vocabulary_path(name))
    assert_same_rows(read_token_shards(spark, output_dir), expected)


def test_token_ids_are_independent_of_word_cache(spark, output_dir, monkeypatch):
    monkeypatch.setattr(tokenizing, "_BLOCK_BYTES", 1000)
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 5000)
    rows = make_documents(map(prose, range(60)))
    write_token_shards(create_corpus_df(spark, rows, 1), output_dir)
    expected = encode_sequentially(rows, get_vocabulary_path())
    assert_same_rows(read_token_shards(spark, output_dir), expected)


def test_shards_can_be_read_in_order_without_spark(spark, output_dir):
    rows = make_documents(prose(seed, 5) for seed in range(300))
    write_token_shards(
        create_corpus_df(spark, rows), output_dir, order=-col("doc_id"), block_bytes=1
    )
    token_id_by_rank = (
        pq.read_table(f"{output_dir}/ranks").sort_by("rank")["token_id"].to_numpy()
    )
    shards = [
        file.read_bytes() for file in sorted(Path(output_dir, "shards").glob("part-*"))
    ]
    blocks = [
        block
        for shard in shards
        for block in decode_shard(shard, token_id_by_rank.astype("<u4"))
    ]
    decoded_rows = [row for block in blocks for row in block.to_pylist()]

    assert len(shards) > 8
    assert [row["doc_id"] for row in decoded_rows] == list(range(299, -1, -1))
    counts = Counter(
        np.frombuffer(b"".join(row["ids"] for row in decoded_rows), "<u4").tolist()
    )
    assert token_id_by_rank.tolist() == sorted(
        counts, key=lambda token: (-counts[token], token)
    )
    with pytest.raises(ValueError, match="No whole block"):
        list(decode_shard(shards[0][:-3], token_id_by_rank))


def test_empty_input_writes_empty_shards(spark, output_dir):
    write_token_shards(create_corpus_df(spark, []), output_dir)
    assert collect_rows(read_token_shards(spark, output_dir)) == []


def test_job_returns_token_offsets_counts_and_checksums(spark, sample):
    expected = [
        select_columns(row, "doc_id start n_tokens")
        | {"ids_crc32": zlib.crc32(row["ids"])}
        for row in encode_sequentially(
            read_table_rows(sample, "documents"), get_vocabulary_path()
        )
    ]
    assert_same_rows(token_files(spark, sample.path), expected)


def test_texts_sharing_doc_id_have_deterministic_order(spark, tmp_path):
    def write_and_read(name, rows):
        write_token_shards(
            create_corpus_df(spark, rows, len(name)), str(tmp_path / name)
        )
        return collect_rows(
            read_token_shards(spark, str(tmp_path / name)).orderBy("start")
        )

    rows = [row | {"doc_id": 7} for row in make_documents(map(prose, range(9)))]
    assert write_and_read("a", rows) == write_and_read("back", rows[::-1])


def test_duplicate_rows_do_not_skew_shard_sizes(spark, output_dir):
    rows = make_documents([prose(1, 5), prose(2, 5)])
    rows = [rows[0]] * 399 + [rows[1]]
    write_token_shards(create_corpus_df(spark, rows), output_dir)
    expected = encode_sequentially(rows, get_vocabulary_path())
    assert_same_rows(read_token_shards(spark, output_dir), expected)
    sizes = [file.stat().st_size for file in Path(output_dir, "shards").glob("part-*")]
    assert max(sizes) < 0.3 * sum(sizes)


def make_encoder(tokenizer):
    return tokenizing._Encoder(tokenizer.to_str(), np.dtype("<u4"), 1)


def assert_encodes_like(tokenizer, encoder, texts):
    actual = encoder.encode(pa.array(texts)).to_pylist()
    for text, ids in zip(texts, actual, strict=True):
        expected = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert np.frombuffer(ids, "<u4").tolist() == expected, text


def test_plain_words_bypass_full_tokenizer_pipeline(monkeypatch):
    tokenizer = Tokenizer.from_file(get_vocabulary_path())
    encoder = make_encoder(tokenizer)
    monkeypatch.setattr(encoder, "_ids", pytest.fail)
    for texts in (
        ["Tea, TEA!! tea... Größe señor? Чай ΟΔΟΣ --", " ", ""],
        ["tea"],
        ["tea"],
    ):
        assert_encodes_like(tokenizer, encoder, texts)


def test_encoder_matches_tokenizer_for_characters_in_any_word_position():
    tokenizer = Tokenizer.from_file(get_vocabulary_path())
    texts = [
        f"{c} A{c} {c}b a{c}{c}. a.{c} a{c}s .{c}s" for c in map(chr, range(0x600))
    ]
    texts += ["a<|endoftext|>. <|ENDOFTEXT|> a</w> </w> IT'S " + "long" * 500]
    assert_encodes_like(tokenizer, make_encoder(tokenizer), texts)


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: tokenizer.add_tokens(["eap"]),
        lambda tokenizer: tokenizer.add_special_tokens(["Tea"]),
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFD()),
    ],
)
def test_encoder_respects_custom_tokenizer_config(change):
    tokenizer = Tokenizer.from_file(get_vocabulary_path())
    change(tokenizer)
    assert_encodes_like(tokenizer, make_encoder(tokenizer), ["Teapot, TEAPOT café."])
