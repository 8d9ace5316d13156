"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

CORPUS_SCHEMA = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
)

# Names the operators use for intermediate columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "doc_key row node size score keep label order range position ids a.b".split()
)


def prose(seed, words=60):
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri po ve du é".split()
    tokens = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(tokens).capitalize() + "."


def make_document(doc_id, text, lang="en", source="web"):
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": source}


def make_documents(texts):
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def create_corpus_df(spark, rows, partitions=3):
    """Create a corpus DataFrame with extra columns that collide with operator column names."""
    table = pa.Table.from_pylist(rows, CORPUS_SCHEMA)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(partitions)


def with_extras(row):
    return row | {name: name for name in CONFLICTING_COLUMNS}


def make_edge_case_rows():
    """Return rows with nulls in each column, empty and very long texts, and duplicate texts and rows."""
    return [
        make_document(100, None),
        make_document(101, ""),
        make_document(102, " \t\n\x0b\x0c\r"),
        make_document(103, "One"),
        make_document(104, prose(104), None, None),
        make_document(None, prose(105)),
        make_document(106, prose(106)),
        make_document(106, prose(106)),
        make_document(107, prose(106)),
        make_document(108, prose(108, 40_000)),
        make_document(109, "a" * 70_000),
        make_document(
            -(2**62), "ÀÉ İstanbul \0 😀 日本語 ~ x~y <|endoftext|> é it's 12.5%"
        ),
        make_document(2**62 + 1, "12 345 !!"),
    ]


def read_table_rows(tables, name):
    return pq.read_table(f"{tables.path}/{name}.parquet").to_pylist()


def create_labels_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, label int")
