"""Pipeline that turns raw documents into token shards in training order.

    python corpus_pipeline.py run /data --output-dir /out

Every stage takes ``(spark, docs, data_dir)``. All but the last return rows of ``docs`` with every
column preserved, regardless of its name, and return an empty DataFrame for empty input. No stage
truncates long texts.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha1
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, lit, xxhash64

from ledgerloom.cli import main
from ledgerloom.llm.corpus import (
    read_benchmark,
    read_documents,
    read_labels,
    with_stored_order,
)
from ledgerloom.llm.curriculum import mix_sources, assign_schedules_round_robin
from ledgerloom.llm.decontamination import drop_contaminated
from ledgerloom.llm.quality import drop_low_quality, fit_text_classifier
from ledgerloom.llm.queries import token_checksums
from ledgerloom.llm.simhash import drop_near_duplicates
from ledgerloom.llm.token_shards import read_token_shards, write_token_shards
from ledgerloom.session import new_scratch_path
from ledgerloom.sources.filesystem import Location
from ledgerloom.sources.inputs import table_path
from ledgerloom.sources.outputs import OutputFolder, OutputTable


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents the quality classifier rejects, using source as host and language as path.

    The classifier is trained on the labelled documents in ``data_dir``; without any, all rows are
    kept. Null text is scored as empty, and duplicate rows are kept or dropped together.
    """
    labels = read_labels(spark, data_dir, "quality")
    classifier = fit_text_classifier(read_documents(spark, data_dir), labels)
    return drop_low_quality(docs, classifier, "source", "lang")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate group. Texts without words form one group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose benchmark overlap reaches 5%. Texts without words are kept."""
    return drop_contaminated(docs, read_benchmark(spark, data_dir))


def mix_for_training(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document up to twice, in curriculum order. Texts without words are dropped.

    Null is treated as a separate source, and rows with the same id and text count as one document.
    """
    return mix_sources(docs, assign_schedules_round_robin(docs))


def write_tokens(
    spark: SparkSession, docs: DataFrame, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write each row's token ids in stored or incoming row order, and return their checksums.

    Null text produces only the end token id. Duplicate rows are written once per occurrence.
    """
    folder = folder or new_scratch_path(spark)
    write_token_shards(with_stored_order(docs), folder, order="order")
    return token_checksums(read_token_shards(spark, folder)).withColumn(
        "folder", lit(folder)
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_for_training),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents and return the token checksums.

    Each stage writes a Parquet table named after it. Token shards are written to the path in the
    result's ``folder`` column. Rerunning with the same ``output_dir`` resumes after the last stage
    completed from the same input files.
    """
    output = OutputFolder(spark, output_dir)
    docs = read_documents(spark, data_dir)
    origin = _fingerprint_inputs(spark, data_dir)
    for name, stage in STAGES:
        if stage is write_tokens:
            stage = partial(stage, folder=f"{output.path}/token_files/{uuid4().hex}")
        table = output.table(name)
        if not (table.exists() and _record(table, origin).exists()):
            table.replace(stage(spark, docs, data_dir))
            _record(table, origin).create_text(origin)
        docs, (origin,) = table.read(), table.live_folders()
    return docs


def _fingerprint_inputs(spark: SparkSession, data_dir: str) -> str:
    """Hash the path, size and modification time of every input file to detect changes."""
    table_paths = [
        table_path(data_dir, name) for name in ("documents", "labels", "benchmark")
    ]
    files = spark.read.load(table_paths, "binaryFile", recursiveFileLookup=True)
    return str(
        files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )


def _record(table: OutputTable, origin: str) -> Location:
    """Return the location of the marker file indicating the table was built from ``origin``."""
    (folder,) = table.live_folders()
    return Location(table.spark, f"{folder}/_from_{sha1(origin.encode()).hexdigest()}")


if __name__ == "__main__":
    main(offered={"run": run})
