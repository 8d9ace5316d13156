"""Reports on sales loads: outcomes, data quality, control totals and profiles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    pmod,
    shiftright,
    struct,
    trunc,
    when,
)

from ledgerloom.conventions import ROW_KEY, UPLOAD_KEY
from ledgerloom.functions.cells import parse_date, parse_number
from ledgerloom.operators.sales import (
    NUMERIC_FIELDS,
    REQUIRED_FIELDS,
    ROW_COUNTS,
    filter_complete_rows,
    load_status,
    row_count_conditions,
    with_trimmed_fields,
    deduplicate_rows,
)

MISMATCH_TOLERANCE = 0.005


def summarize_load_outcomes(validated_df: DataFrame) -> DataFrame:
    """Return each upload's row counts and final status. Duplicate rows are counted once."""
    return _count_distinct_rows(validated_df, row_count_conditions()).select(
        *UPLOAD_KEY, *ROW_COUNTS, load_status().alias("status")
    )


def build_quality_report(raw_df: DataFrame) -> DataFrame:
    """Count missing values, invalid numbers and invalid dates per upload, column and rule."""
    rules = {(name, "missing"): isnull(name) for name in REQUIRED_FIELDS}
    parsers = [(name, "invalid_number", parse_number) for name in NUMERIC_FIELDS]
    for name, rule, parse in [*parsers, ("sale_date", "invalid_date", parse_date)]:
        rules[name, rule] = isnotnull(name) & parse(col(name)).isNull()
    counts = _count_distinct_rows(
        with_trimmed_fields(raw_df),
        {
            "rows": lit(True),
            **{f"{name}_{rule}": rules[name, rule] for name, rule in rules},
        },
    )
    rule_results = (
        struct(
            lit(name).alias("column_name"),
            lit(rule).alias("rule_name"),
            col(f"{name}_{rule}").alias("violations"),
            col(f"first_{name}_{rule}").alias("first_row_no"),
        )
        for name, rule in rules
    )
    return (
        counts.select(*UPLOAD_KEY, "rows", inline(array(*rule_results)))
        .where(col("violations") > 0)
        .withColumn("share", col("violations") / col("rows"))
        .drop("rows")
    )


def compute_control_totals(records: DataFrame) -> DataFrame:
    """Compute monthly totals per business, with counts of zero and mismatched sale amounts."""
    deviation = F.abs(col("price") * col("quantity") - col("total_sales"))
    return records.groupBy(
        "business_id", trunc("sale_date", "month").alias("sale_month")
    ).agg(
        count("*").alias("records"),
        F.sum("quantity").alias("units"),
        F.sum("total_sales").alias("total_sales"),
        count_distinct("customer_id").alias("customers"),
        count_if(col("total_sales") == 0).alias("zero_totals"),
        count_if(deviation > MISMATCH_TOLERANCE).alias("mismatches"),
    )


def build_sales_profile(
    validated_df: DataFrame,
    rows_read: int,
    hll_precision: int = 14,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate distinct customers, distinct products and sale amount quantiles per business.

    Only complete rows are included. At a HyperLogLog precision of 14, distinct counts have an
    error of about 0.8%. The rank error of a quantile is at most ``row_count / accuracy``.
    """
    df = filter_complete_rows(validated_df).select(
        *ROW_KEY, "customer_id", "product", "total_sales"
    )
    quantiles = percentile_approx("total_sales", [0.5, 0.99], accuracy)

    def estimate_distinct_count(name: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(name, hll_precision))

    return (
        deduplicate_rows(df, rows_read)
        .groupBy("business_id")
        .agg(
            count("*").alias("row_count"),
            estimate_distinct_count("customer_id").alias("customers"),
            estimate_distinct_count("product").alias("products"),
            quantiles[0].alias("median_total"),
            quantiles[1].alias("p99_total"),
        )
    )


def _count_distinct_rows(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Count distinct matching rows per upload and condition, with the ``first_*`` row number.

    Each block of 64 row numbers becomes one bitmask per condition. Duplicates set the same bit,
    so the counts are exact, and only one row per block is shuffled instead of one per sale.
    """
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod("row_no", 64).cast("int")
    )
    block_masks = (
        df.select(*ROW_KEY, *(cond.alias(name) for name, cond in conditions.items()))
        .groupBy(*UPLOAD_KEY, shiftright("row_no", 6))
        .agg(
            *(
                bit_or(when(col(name), bit).otherwise(0)).alias(name)
                for name in conditions
            ),
            *(
                F.min(when(col(name), col("row_no"))).alias(f"first_{name}")
                for name in conditions
            ),
        )
    )
    return block_masks.groupBy(*UPLOAD_KEY).agg(
        *(F.sum(bit_count(name)).alias(name) for name in conditions),
        *(F.min(f"first_{name}").alias(f"first_{name}") for name in conditions),
    )
