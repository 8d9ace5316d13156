"""Scalability tests that trigger large-input behavior on small data by lowering thresholds."""

import re
from contextlib import contextmanager
from threading import Timer
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    lag,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from ledgerloom import cli, session
from ledgerloom.functions.markup import strip_tags
from ledgerloom.operators import (
    bm25,
    chunking,
    csv_files,
    lexicon,
    relational,
    search_index,
    text_search,
    vector_search,
)
from ledgerloom.plans import (
    annotation,
    learning,
    registry,
    router,
    sales,
    search,
    store,
    text,
    workers,
)
from ledgerloom.sources.schemas import TABLE_SCHEMAS
from tests.expected import annotation as expected_annotation
from tests.expected import files as expected_files
from tests.expected import search as expected_search
from tests.expected import text as expected_text
from tests.support import (
    MANY_SMALL_TASKS,
    NO_BROADCASTS,
    LOW_SKEW_THRESHOLDS,
    Tables,
    assert_job_matches,
    configured,
    make_timestamp,
    get_query_plan,
    splits_skewed_partition,
)


@contextmanager
def patience(spark, seconds):
    timer = Timer(seconds, spark.sparkContext.cancelAllJobs)
    timer.start()
    try:
        yield
    finally:
        timer.cancel()


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500)
    return spark.range(0, 30_000, 1, 8).select(
        key.alias("key"), xxhash64("id").alias("value")
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return Tables.write(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, [])
    )


@pytest.fixture(scope="session")
def one_common_word(odd, tmp_path_factory):
    """Write tables in which every note, chunk, entry and search request has the same term."""
    ids, word = range(6000), "qz"
    note = odd.business_notes[0]
    chunk = odd.tagged_chunks[0]
    entry = odd.search_entries[0]
    keywords = {
        "ranked_keywords": [(word, 1.0)],
        "all_terms": [word],
        "keywords": [word],
    }
    request = dict.fromkeys(odd.search_requests[0]) | {
        "request_id": 1,
        "query_text": word,
    }
    lexicon_row = odd.word_lexicon[0] | {
        "polarity": 0.5,
        "is_piece": True,
        "is_stopword": False,
    }
    return Tables.write(
        tmp_path_factory.mktemp("common"),
        business_notes=[note | {"doc_id": row_id, "text": word} for row_id in ids],
        tagged_chunks=[
            chunk | {"chunk_id": row_id, "sentences": [word]} for row_id in ids
        ],
        search_entries=[
            entry
            | {"entry_id": row_id, "sentences": [word], "indexed_metadata": keywords}
            for row_id in ids
        ],
        search_requests=[request],
        word_lexicon=[lexicon_row | {"term": term} for term in (word, "other")],
    )


def test_skewed_key_is_split_when_joined_to_aggregate(spark, lopsided):
    with configured(spark, NO_BROADCASTS | MANY_SMALL_TASKS | LOW_SKEW_THRESHOLDS):
        joined_df = relational.join_skewed(
            lopsided, lopsided.groupBy("key").count(), ["key"], "left"
        )
        assert len(joined_df.collect()) == 30_000
        assert "skew=true" in get_query_plan(joined_df)


def contenders_in_the_text_index(spark, data_dir):
    """Return the output of the ``search_text_index`` step joining requests to postings on term."""
    with patch.object(bm25, "contenders", wraps=bm25.contenders) as spy:
        search.search_text_index(spark, data_dir)
    return bm25.contenders(*spy.call_args.args)


@pytest.mark.parametrize(
    "job",
    [
        annotation.score_sentiment,
        annotation.chunk_subwords,
        search.search_full_text,
        contenders_in_the_text_index,
        search.search_phrases,
        search.search_facets,
        search.search_ranked_keywords,
    ],
)
def test_skewed_term_join_is_split_across_tasks(
    spark, one_common_word, monkeypatch, job
):
    monkeypatch.setattr(lexicon, "MOST_INLINED_TERMS", 1)
    monkeypatch.setattr(chunking, "MOST_BROADCAST_PIECES", 1)
    monkeypatch.setattr(search_index, "MOST_LISTED_TERMS", 0)
    monkeypatch.setattr(relational, "MOST_BROADCAST_BYTES", 1)
    with configured(spark, NO_BROADCASTS | MANY_SMALL_TASKS | LOW_SKEW_THRESHOLDS):
        assert splits_skewed_partition(job(spark, one_common_word.path), "term")


def test_row_number_and_lag_split_skewed_group_across_tasks(spark, lopsided):
    window = Window.partitionBy("key").orderBy("value")
    with configured(spark, MANY_SMALL_TASKS):
        numbered_df = relational.with_row_numbers(lopsided, ["key"], ["value"], "n")
        lagged_df = relational.with_lag(lopsided, ["key"], ["value"], "value", "before")
        expected_numbered_df = lopsided.withColumn(
            "n", row_number().over(window).cast("bigint")
        )
        assert sorted(numbered_df.collect()) == sorted(expected_numbered_df.collect())
        expected_lagged_df = lopsided.withColumn("before", lag("value").over(window))
        assert sorted(lagged_df.collect()) == sorted(expected_lagged_df.collect())
        assert (
            numbered_df.where("key = 0").select(spark_partition_id()).distinct().count()
            > 2
        )


@pytest.mark.parametrize("k", [10, 1500])
def test_top_per_group_limits_rows_before_final_shuffle(lopsided, k):
    top_df = relational.top_per_group(lopsided, ["key"], ["value"], k)
    expected = lopsided.where("key = 0").orderBy("value").take(k)
    assert (
        top_df.where("key = 0").orderBy("hit_rank").drop("hit_rank").collect()
        == expected
    )
    assert (
        "Partial" in get_query_plan(top_df)
        or len(re.findall(r"\) Window\b", get_query_plan(top_df))) == 2
    )


@pytest.mark.parametrize(
    "module, limit, job, models",
    [
        (
            lexicon,
            "MOST_INLINED_TERMS",
            annotation.score_sentiment,
            expected_annotation,
        ),
        (
            lexicon,
            "MOST_INLINED_TERMS",
            annotation.keyword_metadata,
            expected_annotation,
        ),
        (
            chunking,
            "MOST_BROADCAST_PIECES",
            annotation.chunk_subwords,
            expected_annotation,
        ),
        (
            vector_search,
            "MOST_BROADCAST_REQUESTS",
            search.knn_inner_product,
            expected_search,
        ),
        (
            vector_search,
            "MOST_BROADCAST_REQUESTS",
            search.knn_cosine_scoped,
            expected_search,
        ),
        (search_index, "MOST_LISTED_TERMS", search.search_text_index, expected_search),
        (
            text_search,
            "MOST_PAIRS_SCORED_OUTRIGHT",
            search.search_full_text,
            expected_search,
        ),
        (
            relational,
            "MOST_BROADCAST_BYTES",
            search.fuse_search_results,
            expected_search,
        ),
        (relational, "MOST_BROADCAST_BYTES", text.correct_spelling, expected_text),
        (relational, "MOST_BROADCAST_BYTES", workers.load_sales_files, expected_files),
    ],
    ids=lambda value: getattr(value, "__name__", value).rpartition(".")[2],
)
def test_results_are_unchanged_above_broadcast_threshold(
    spark, odd, monkeypatch, module, limit, job, models
):
    monkeypatch.setattr(module, limit, 1)
    monkeypatch.setattr(vector_search, "TILE_ROWS", 25)
    with configured(spark, NO_BROADCASTS):
        assert_job_matches(spark, odd, job, models)


@pytest.mark.parametrize(
    "job",
    [
        store.read_sales_csv,
        store.load_inventory_files,
        workers.load_sales_files,
        workers.ingest_uploads_end_to_end,
    ],
)
def test_results_are_unchanged_when_files_are_split(spark, odd, monkeypatch, job):
    monkeypatch.setattr(csv_files, "LONG_FILE_BYTES", 0)
    monkeypatch.setattr(csv_files, "PIECE_RECORDS", 2)
    assert_job_matches(spark, odd, job, expected_files)


@pytest.mark.parametrize(
    "job",
    [
        annotation.keyword_metadata,
        annotation.score_sentiment,
        learning.learn_named_entities,
    ],
)
def test_runtime_is_not_quadratic_in_chunk_length(spark, odd, tmp_path, job):
    words = [f"word{i}" for i in range(60_000)]
    chunk = odd.tagged_chunks[0] | {
        "upload_timestamp": make_timestamp(),
        "sentences": words,
        "tokens": [(word, "NOUN") for word in words],
        "entities": [
            (word, "ORG", position, position) for position, word in enumerate(words, 1)
        ],
    }
    newer_chunk = chunk | {"chunk_id": -1, "upload_timestamp": make_timestamp(100)}
    tables = Tables.write(
        tmp_path, tagged_chunks=[chunk, newer_chunk], word_lexicon=odd.word_lexicon
    )
    with patience(spark, 90):
        job(spark, tables.path).collect()


def test_strip_tags_handles_large_unclosed_markup_within_timeout(spark):
    """The inputs are deliberately pathological."""
    closed_tags = "<!-- a --><script>b</script><style>c</style>"
    fragments = ["<!-- >x", "<script>x", "<STYLE a>x", "<!--<script <style >x"]
    texts_df = spark.createDataFrame(
        [(closed_tags + fragment * 150_000,) for fragment in fragments], ["text"]
    )
    with patience(spark, 30):
        assert texts_df.select(strip_tags(col("text"))).collect() == [
            ("x" * 150_000,)
        ] * len(fragments)


def test_large_file_is_parsed_across_tasks(spark):
    content = b"n,note\n" + b"".join(
        b'%d,"two\nlines"\n' % n for n in range(1, 200_001)
    )
    file_df = spark.createDataFrame([(content,)], "content binary")
    with configured(spark, MANY_SMALL_TASKS), session.cached(
        csv_files.in_pieces(file_df)
    ) as splits_df:
        parsed_df = csv_files.read_by_header(splits_df, {"n": "n"}).where("n = row_no")
        rows_per_task = [
            row["count"]
            for row in parsed_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(rows_per_task) == 200_000
    assert max(rows_per_task) <= 25_000


@pytest.mark.parametrize(
    "job",
    [
        router.routing_errors,
        store.read_sales_csv,
        store.decode_text_files,
        text.extract_amounts,
        text.redact_sensitive_text,
        annotation.chunk_notes,
        annotation.score_sentiment,
        annotation.keyword_metadata,
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, sample, job):
    assert not re.search(
        "ENSURE_REQUIREMENTS|Python", get_query_plan(job(spark, sample.path))
    )


@pytest.mark.parametrize(
    "job, costly, times",
    [
        (router.routing_errors, "from_json(StructField(Records", 1),
        (router.extract_file_metadata, "from_json(StructField(Records", 1),
        (registry.find_stalled_files, "from_json(StructField(company", 1),
        (store.read_sales_csv, '(?:[^"\\r\\n]++', 1),
        (sales.sales_control_totals, "$1$6$9$12", 1),
        (text.strip_markup, "converted(", 2),
    ],
)
def test_filters_do_not_duplicate_parsing_expressions(
    spark, sample, job, costly, times
):
    assert get_query_plan(job(spark, sample.path)).count(costly) == times


@pytest.mark.parametrize(
    "job, column",
    [
        (store.list_storage_prefixes, "content"),
        (store.reconcile_store_registry, "content"),
        (sales.sales_load_outcomes, "category"),
        (search.knn_inner_product, "sentences"),
        (search.search_facets, "ranked_keywords"),
        (search.business_top_keywords, "all_terms"),
        (annotation.score_sentiment, "tokens"),
    ],
)
def test_unused_columns_are_pruned(spark, sample, job, column):
    scans = re.findall("ReadSchema: .*", get_query_plan(job(spark, sample.path)))
    assert scans and not any(column in scan for scan in scans)


@pytest.mark.concurrent
@pytest.mark.parametrize("job", cli.get_jobs().values())
def test_every_job_handles_empty_tables(spark, empty, job):
    assert job(spark, empty.path).collect() == []


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
