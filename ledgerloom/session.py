"""Helpers for Spark session setup, shared storage, and caching and checkpointing DataFrames."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect job results."""
    builder = SparkSession.builder.appName("ledgerloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors reach, as the cluster names it in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ledgerloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/ledgerloom-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch path under the shared directory and delete it recursively on exit."""
    scratch_dir = new_scratch_path(spark)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
    try:
        yield scratch_dir
    finally:
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialise a large DataFrame as compressed Parquet files that are deleted on exit.

    A checkpoint uses the in-memory row format, where a token array is many times the text's size.
    """
    spark = rows.sparkSession
    with scratch_folder(spark) as staging_dir:
        rows.write.parquet(staging_dir, compression="zstd")
        yield spark.read.schema(rows.schema).parquet(staging_dir)


def bind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind ``rows`` to ``spark`` and its config, as a stateful stream's session disables AQE."""
    return spark.createDataFrame([], rows.schema).limit(0).union(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a large DataFrame and unpersist it on exit. Lost partitions are recomputed.

    The cache is populated eagerly so that concurrent actions do not each compute the same data.
    """
    rows = rows.persist()
    try:
        rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
