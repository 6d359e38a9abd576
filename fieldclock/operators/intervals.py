"""Interval overlap detection, sessionization and time range aggregation.

The data can be heavily skewed: one standing ticket may account for a large share of all rows. Windows are
therefore partitioned by key and time bucket, and only per-bucket summaries are sorted across a whole key.
No pairwise row comparisons are needed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    sequence,
    when,
)

from fieldclock.functions import stats
from fieldclock.functions.times import (
    MINUTE,
    epoch_micros,
    hour_number,
    micros_between,
    sum_micros,
)
from fieldclock.sources.workspace import materialize

# The maximum time block size is 2**36 microseconds, about 19 hours.
_MAX_BLOCK_BITS = 36


def summarize_interval_union(intervals: DataFrame, key: str) -> DataFrame:
    """Summarize the union of each key's positive-length intervals.

    Returns ``n_stretches`` (the count after merging overlapping or adjacent intervals), the merged duration
    ``net_micros``, the unmerged duration ``gross_micros``, ``first_start``, ``last_end`` and ``has_overlap``
    (whether two distinct intervals share more than an endpoint).

    Each interval is aggregated in its start hour and emits a marker row in its end hour. Each hour can then be
    processed independently, unless an earlier interval fully spans it; the final aggregation corrects for that.
    """
    start = col("start_time")
    end = col("end_time")
    prev_max_end = col("reach")
    is_start_hour = col("hour") == hour_number(start)
    per_start_df = (
        intervals.filter(end > start)
        .withColumn(
            "hour", explode(array_distinct(array(hour_number(start), hour_number(end))))
        )
        .withColumn("start_time", when(is_start_hour, start))
        .groupBy(key, "hour", "start_time")
        .agg(
            F.max(end).alias("end_time"),
            stats.has_multiple_values(end).alias("has_overlap"),
            sum_micros(micros_between(start, end)).alias("gross_micros"),
        )
    )
    prev_starts_window = (
        Window.partitionBy(key, "hour")
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hourly_df = (
        per_start_df.withColumn("reach", F.max(end).over(prev_starts_window))
        .filter(start.isNotNull())
        .groupBy(key, "hour")
        .agg(
            count_if(prev_max_end.isNull() | (prev_max_end < start)).alias(
                "n_stretches"
            ),
            sum_micros(
                micros_between(
                    greatest(start, prev_max_end), greatest(end, prev_max_end)
                )
            ).alias("net_micros"),
            F.sum("gross_micros").alias("gross_micros"),
            F.min(start).alias("start_time"),
            F.max(end).alias("end_time"),
            (count_if(col("has_overlap") | (prev_max_end > start)) > 0).alias(
                "has_overlap"
            ),
        )
    )
    prev_hours_window = (
        Window.partitionBy(key)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_spanned = hour_number(prev_max_end) > col("hour")
    uncovered_micros = micros_between(prev_max_end, greatest(end, prev_max_end))
    return (
        hourly_df.withColumn("reach", F.max(end).over(prev_hours_window))
        .groupBy(key)
        .agg(
            F.sum(when(is_spanned, 0).otherwise(col("n_stretches"))).alias(
                "n_stretches"
            ),
            F.sum(
                when(is_spanned, uncovered_micros).otherwise(col("net_micros"))
            ).alias("net_micros"),
            F.sum("gross_micros").alias("gross_micros"),
            F.min(start).alias("first_start"),
            F.max(end).alias("last_end"),
            (count_if(is_spanned | col("has_overlap")) > 0).alias("has_overlap"),
        )
    )


def merge_sessions(
    intervals: DataFrame, keys: Sequence[str], gap_minutes: float
) -> DataFrame:
    """Merge intervals (``start_time``, ``end_time``, ``n_points``) less than ``gap_minutes`` apart into sessions.

    Intervals are merged within each hour first. An hour's sessions are at least ``gap_minutes`` apart, so the
    size of the second pass is bounded by the time range rather than the input row count.
    """
    if gap_minutes <= 0:
        raise ValueError("gap_minutes must be positive.")

    def sessionize(df: DataFrame, groups: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*groups).orderBy("start_time", "end_time")
        prev_max_end = F.max("end_time").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = (
            micros_between(prev_max_end, col("start_time")) >= gap_minutes * MINUTE
        )
        return (
            df.withColumn("_opens", is_new_session)
            .withColumn("_session", count_if("_opens").over(window))
            .groupBy(*groups, "_session")
            .agg(
                F.min("start_time").alias("start_time"),
                F.max("end_time").alias("end_time"),
                F.sum("n_points").alias("n_points"),
            )
            .select(*keys, "start_time", "end_time", "n_points")
        )

    hourly_sessions = sessionize(
        intervals.withColumn("_hour", hour_number(col("start_time"))), [*keys, "_hour"]
    )
    return sessionize(hourly_sessions, keys)


def summarize_points(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    time: str,
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
) -> DataFrame:
    """For each distinct interval, aggregate the points with matching keys from ``start_time`` to ``end_time``.

    The end is exclusive, and intervals with no points are omitted. To avoid a range join, each interval is
    split at the boundaries of fixed-size time blocks no longer than the interval. Every segment is then a
    prefix or suffix of a block, so its result comes from a running aggregate over that block's points.
    """
    keys = list(keys)
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    point_aggs = points.groupBy(*keys, epoch_micros(col(time)).alias("_at"))
    point_aggs = materialize(
        point_aggs.agg(
            *[agg_funcs[name](x).alias(name) for name, x in (sums | maxima).items()]
        )
    )
    clipped_intervals = materialize(_clip_to_point_range(intervals, point_aggs, keys))

    def get_block_id(column: str) -> Column:
        return expr(f"shiftright({column}, _bits)")

    is_suffix = col("_first") > expr("shiftleft(_block, _bits)")
    segments = (
        clipped_intervals.withColumn(
            "_block", explode(sequence(get_block_id("_first"), get_block_id("_last")))
        )
        .withColumns(
            {
                "_is_tail": is_suffix,
                "_at": when(is_suffix, col("_first")).otherwise(col("_last")),
            }
        )
        .drop("_first", "_last")
    )
    block_sizes = clipped_intervals.select(*keys, "_bits").distinct()
    block_points = point_aggs.join(block_sizes, keys).withColumn(
        "_block", get_block_id("_at")
    )

    block_window = Window.partitionBy(*keys, "_bits", "_block")
    prefix_window = block_window.orderBy("_at")
    suffix_window = block_window.orderBy(desc("_at"))
    running_aggs = {
        name: when(col("_is_tail"), agg_fn(name).over(suffix_window)).otherwise(
            agg_fn(name).over(prefix_window)
        )
        for name, agg_fn in agg_funcs.items()
    }
    return (
        segments.unionByName(block_points, allowMissingColumns=True)
        .withColumns(running_aggs)
        .filter(col("_is_tail").isNotNull())
        .dropna(how="all", subset=list(agg_funcs))
        .groupBy(*keys, "start_time", "end_time")
        .agg(*[agg_fn(name).alias(name) for name, agg_fn in agg_funcs.items()])
    )


def _clip_to_point_range(
    intervals: DataFrame, points: DataFrame, keys: list[str]
) -> DataFrame:
    """Clip each interval to the time range of its key's points and choose its block size."""
    point_ranges = materialize(
        points.groupBy(*keys).agg(
            F.min("_at").alias("_first"), F.max("_at").alias("_last")
        )
    )
    bounds = {
        "_first": greatest(epoch_micros(col("start_time")), "_first"),
        "_last": least(epoch_micros(col("end_time")) - 1, "_last"),
    }
    # A key's points are replicated once per block size. Using only powers of four halves the number of sizes.
    log2_length = length(F.bin(col("_last") - col("_first") + 1)) - 1
    return (
        intervals.select(*keys, "start_time", "end_time")
        .dropna()
        .distinct()
        .join(point_ranges, keys)
        .withColumns(bounds)
        .filter(col("_first") <= col("_last"))
        .withColumn("_bits", least(log2_length - log2_length % 2, lit(_MAX_BLOCK_BITS)))
    )
