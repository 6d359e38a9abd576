"""Ranks, running totals and exact quantiles for groups of any size.

A window partitioned by a low-cardinality column would sort each group in a single task, so the rows are range
partitioned instead. Each partition is summed independently and offset by the totals of the preceding partitions.
A single window per group is used only for summaries that are confirmed to be small.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, spark_partition_id

from fieldclock.operators.frames import join_null_safe
from fieldclock.sources.workspace import (
    compute_summary,
    materialize_lookup,
    materialize,
)


def with_running_totals(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, Column],
    is_summary: bool = False,
) -> DataFrame:
    """Add an inclusive running total ``<name>`` and a group total ``<name>_total`` for each entry of ``measures``.

    ``order`` must have no ties within a group. Set ``is_summary`` when the input is likely to be small, so that
    checking its size is worthwhile.
    """
    rows, is_small = compute_summary(rows) if is_summary else (rows, False)
    if is_small:
        group_window = Window.partitionBy(*groups)
        running_totals = {
            name: F.sum(expr).over(group_window.orderBy(*order))
            for name, expr in measures.items()
        }
        group_totals = {
            f"{name}_total": F.sum(expr).over(group_window)
            for name, expr in measures.items()
        }
        return rows.withColumns(running_totals | group_totals)

    measure_cols = {f"_{name}": expr for name, expr in measures.items()}
    partitioned_df = rows.withColumns(measure_cols).repartitionByRange(*groups, *order)
    # Range boundaries are sampled, so materialize to ensure both consumers see the same partition assignment.
    partitioned_df = materialize(
        partitioned_df.withColumn("_range", spark_partition_id())
    )

    group_window = Window.partitionBy(*groups)
    prev_ranges_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = partitioned_df.groupBy(*groups, "_range").agg(
        *[F.sum(f"_{name}").alias(name) for name in measures]
    )
    offsets = subtotals.select(
        *groups,
        "_range",
        *[
            coalesce(F.sum(name).over(prev_ranges_window), lit(0)).alias(name)
            for name in measures
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in measures],
    )

    running_window = (
        Window.partitionBy(*groups, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        join_null_safe(partitioned_df, materialize_lookup(offsets), [*groups, "_range"])
        .withColumns(
            {
                name: col(name) + F.sum(f"_{name}").over(running_window)
                for name in measures
            }
        )
        .drop("_range", *measure_cols)
    )


def with_rank(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    is_summary: bool = False,
) -> DataFrame:
    """Add ``rank_no``, the 1-based row number within each group, and ``group_size``, the group's row count."""
    ranked_df = with_running_totals(
        rows, groups, order, {"rank_no": lit(1)}, is_summary
    )
    return ranked_df.withColumnRenamed("rank_no_total", "group_size")


def compute_value_ranks(
    rows: DataFrame, groups: Sequence[str], value_col: str
) -> DataFrame:
    """For each distinct value in a group, count smaller (``n_below``), equal and all (``n_all``) non-null values."""
    counts = (
        rows.dropna(subset=[value_col])
        .groupBy(*groups, value_col)
        .agg(count("*").alias("n_equal"))
    )
    return with_running_totals(
        counts, groups, [value_col], {"n_through": col("n_equal")}, is_summary=True
    ).select(
        *groups,
        value_col,
        (col("n_through") - col("n_equal")).alias("n_below"),
        "n_equal",
        col("n_through_total").alias("n_all"),
    )


def quantile_bins(
    rows: DataFrame, groups: Sequence[str], value_col: str, n_bins: int
) -> DataFrame:
    """Compute up to ``n_bins`` equal-frequency bins per group, with a 1-based ``bin_no``, ``low`` and ``high``.

    Tied values share a bin, so a frequent value can leave gaps in the bin numbers.
    """
    bin_no = F.expr(f"int({int(n_bins)} * n_below div n_all) + 1").alias("bin_no")
    bounds = F.min(value_col).alias("low"), F.max(value_col).alias("high")
    return (
        compute_value_ranks(rows, groups, value_col)
        .groupBy(*groups, bin_no)
        .agg(*bounds)
    )


def exact_median(rows: DataFrame, groups: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's exact ``median``, averaging the two middle values when the count is even."""
    n_below = col("n_below")
    cum_count = col("n_below") + col("n_equal")
    middle_df = compute_value_ranks(rows, groups, value_col).filter(
        col("n_all").between(2 * n_below, 2 * cum_count)
    )
    return middle_df.groupBy(*groups).agg(avg(value_col).alias("median"))
