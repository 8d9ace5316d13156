"""Jobs that load and report on sales rows already split into fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnull,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from ledgerloom.conventions import ROW_KEY, UPLOAD_KEY
from ledgerloom.operators import sales, sales_reports
from ledgerloom.operators.relational import checkpoint_lookup, join_skewed
from ledgerloom.operators.sales import FILE_KEY, LINE_COLUMNS, LINE_KEY
from ledgerloom.session import cached, checkpointed, run_concurrently
from ledgerloom.sources import service_tables
from ledgerloom.sources.history import History
from ledgerloom.sources.inputs import read_repartitioned, read_table
from ledgerloom.sources.outputs import OutputFolder, OutputTable


def clean_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the fields of complete rows, parse numbers and dates (four formats), and deduplicate."""
    complete = sales.filter_complete_rows(_read_validated_rows(spark, data_dir))
    cleaned = complete.select(*ROW_KEY, *sales.SALE_COLUMNS)
    return sales.deduplicate_rows(cleaned, _count_raw_rows(spark, data_dir))


def rejected_sales_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List rejected rows with the rejection reason, so that a business can fix its file.

    Writes them, with all their raw field values, to ``unstorable_sales_rows``.
    """
    rejected = sales.get_rejected_rows(
        _read_validated_rows(spark, data_dir), "file_name"
    )
    rejected = sales.deduplicate_rows(rejected, _count_raw_rows(spark, data_dir))
    return (
        OutputFolder(spark, output_dir)
        .publish("unstorable_sales_rows", rejected)
        .withColumnRenamed("raw_sale_date", "raw_date")
        .select(*ROW_KEY, "reason", "missing_fields", "raw_date", "raw_quantity")
    )


def load_sales_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the rows of registered uploads as typed records with their context; return the table.

    Upserts ``bulk_sales_records``, ``bulk_sales_rejects`` and ``bulk_sales_counts``. Rows from an
    unregistered upload count as failed. An upload may span several loads, and a row that changes
    between valid and rejected is deleted from its previous table.
    """
    output = OutputFolder(spark, output_dir)
    records, rejects = (
        output.table(name, ROW_KEY, located_by="upload_timestamp")
        for name in ("bulk_sales_records", "bulk_sales_rejects")
    )
    counts = service_tables.per_upload_table(output, "bulk_sales_counts")
    raw = read_table(spark, data_dir, "raw_sales_rows")
    rows = sales.validate_sales_rows(sales.deduplicate_by_block(raw, raw.count()))
    contexts = sales.get_block_contexts(
        raw, read_table(spark, data_dir, "file_registry")
    )
    with cached(sales.with_registry_context(rows, contexts)) as validated:
        outcomes, reclassified = validated.select(*ROW_KEY, "reason"), None
        if records.exists() and rejects.exists():
            outcomes, reclassified = _merge_previous_outcomes(
                outcomes, records, rejects
            )
        run_concurrently(
            spark,
            lambda: records.upsert(
                sales.sales_records(validated), withdraw=reclassified
            ),
            lambda: rejects.upsert(
                sales.get_rejected_rows(validated, "file_name"), withdraw=reclassified
            ),
            lambda: counts.upsert(sales.count_rows_by_outcome(outcomes)),
        )
    return records.read()


def upsert_sales_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert sales files into ``sales_lines`` (latest upload wins) and return the table.

    The older half of the time range is committed before the newer half is merged into it, so a
    backfill is usable early. The result does not depend on how the rows are split.
    """
    output = OutputFolder(spark, output_dir)
    seconds = unix_seconds("upload_timestamp")
    midpoint_expr = floor((F.min(seconds) + F.max(seconds)) / 2)
    (midpoint_seconds,) = (
        read_table(spark, data_dir, "raw_sales_rows").agg(midpoint_expr).first()
    )
    rows = read_repartitioned(spark, data_dir, "raw_sales_rows")
    is_older = col("upload_timestamp") < timestamp_seconds(lit(midpoint_seconds))
    for predicate in (is_older, ~is_older):
        merge_sales_lines(output, rows.where(predicate))
    return output.read("sales_lines")


def merge_sales_lines(output: OutputFolder, rows: DataFrame) -> None:
    """Merge raw rows into ``sales_lines``, reading and rewriting only the affected files.

    Each row is parsed once. Files uploaded once only need deduplication. Re-uploaded files need
    version resolution, and ``sales_line_writes`` logs every upload that wrote each line. Write
    counts are derived from that log rather than incremented, so replaying or resuming a merge is
    idempotent.
    """
    table = output.table("sales_lines", FILE_KEY, located_by="file_name")
    write_log = output.table("sales_line_writes", FILE_KEY, located_by="file_name")
    with cached(sales.get_valid_lines(rows)) as versions:
        if table.exists():
            history = History(versions.select(*FILE_KEY).distinct(), None, FILE_KEY)
            writes = history.of(
                write_log, like=versions.select(*LINE_KEY, "upload_timestamp")
            )
            existing = history.of(table, like=versions).unionByName(
                writes, allowMissingColumns=True
            )
            versions = versions.union(checkpointed(existing))
        affected = join_skewed(
            versions, checkpoint_lookup(sales.get_affected_files(versions)), FILE_KEY
        )
        resent = checkpointed(affected.where("is_resent").select(*LINE_COLUMNS))
        write_log.upsert(resent.select(*LINE_KEY, "upload_timestamp").distinct())
        sent_once = affected.where("NOT is_resent").select(*LINE_COLUMNS)
        sent_once = sales.deduplicate_rows(sent_once, versions.count())
        lines = sales.resolve_line_versions(resent).unionByName(
            sent_once.withColumn("writes", lit(1))
        )
        table.upsert(lines)


def sales_load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's rows read, skipped, failed and stored, and its final status."""
    return sales_reports.summarize_load_outcomes(_read_validated_rows(spark, data_dir))


def sales_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, invalid numbers and invalid dates per upload, column and rule."""
    return sales_reports.build_quality_report(
        read_repartitioned(spark, data_dir, "raw_sales_rows")
    )


def sales_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales totals per business, counting re-uploaded files only once."""
    lines = sales.get_valid_lines(read_repartitioned(spark, data_dir, "raw_sales_rows"))
    return sales_reports.compute_control_totals(sales.get_latest_lines(lines))


def approx_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each business's distinct customer and product counts and typical and top amounts."""
    return sales_reports.build_sales_profile(
        _read_validated_rows(spark, data_dir), _count_raw_rows(spark, data_dir)
    )


def _merge_previous_outcomes(
    outcomes: DataFrame, records: OutputTable, rejects: OutputTable
) -> tuple[DataFrame, DataFrame]:
    """Return each row's latest outcome, and the rows that changed between valid and rejected.

    Covers all rows loaded so far for the uploads in ``outcomes``. No other uploads are read.
    """
    history = History(outcomes.select(*UPLOAD_KEY).distinct(), None)
    existing = history.of(rejects, like=outcomes).unionByName(
        history.of(records, like=outcomes.select(*ROW_KEY)), allowMissingColumns=True
    )
    previous, current = (
        rows.select(*ROW_KEY, struct("reason").alias(name))
        for name, rows in (("before", existing), ("now", outcomes))
    )
    joined = checkpointed(current.join(previous, ROW_KEY, "full"))
    latest = joined.select(
        *ROW_KEY, coalesce("now", "before")["reason"].alias("reason")
    ).distinct()
    return latest, joined.dropna().where(
        isnull("now.reason") != isnull("before.reason")
    )


def _read_validated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.validate_sales_rows(
        read_repartitioned(spark, data_dir, "raw_sales_rows")
    )


def _count_raw_rows(spark: SparkSession, data_dir: str) -> int:
    return read_table(spark, data_dir, "raw_sales_rows").count()
