"""Running totals over the time log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    call_function,
    col,
    current_timestamp,
    lit,
    pmod,
    when,
    zeroifnull,
)

from fieldclock.functions.times import HOUR, MINUTE, interval_micros, micros_between
from fieldclock.operators.durations import filter_work_intervals
from fieldclock.sources.keyed_table import KeyedTable
from fieldclock.sources.tables import stream_table
from fieldclock.sources.workspace import new_folder
from fieldclock.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_INTERVAL_KEYS = ("job_id", "worker_id", "start_time", "end_time")
_TOTALS = ("n_intervals", "n_open", "n_late", "work_micros")
_SCHEMA = "job_id long, n_intervals long, n_open long, n_late long, work_micros decimal(38), work_minutes long"


def stream_work_minutes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each job's logged work minutes in ``durations``, deduplicating intervals across batches.

    An interval is late if no copy of it arrived within an hour of its end. The stored table also holds the exact
    total in ``work_micros``, so that fractional minutes accumulate across batches.
    """
    output_dir = output_dir or new_folder(spark, "work-minutes")
    table = KeyedTable(spark, f"{output_dir}/durations", _SCHEMA, ["job_id"])

    def process_batch(increments: DataFrame, version: int) -> None:
        existing = table.read(
            before=version, matching=increments.select("job_id").distinct()
        ).drop("work_minutes")
        totals = (
            existing.unionByName(increments)
            .groupBy("job_id")
            .agg(*(F.sum(name).alias(name) for name in _TOTALS))
        )
        floored_micros = col("work_micros") - pmod("work_micros", lit(MINUTE))
        table.upsert(
            version,
            totals.withColumn(
                "work_minutes", call_function("div", floored_micros, lit(MINUTE))
            ),
        )

    intervals = filter_work_intervals(
        stream_table(spark, data_dir, "time_log", pace.files_per_batch)
    )
    run_stream(
        _compute_increments(intervals), process_batch, output_dir, pace, "update"
    )
    return table.read().drop("work_micros")


def _compute_increments(intervals: DataFrame) -> DataFrame:
    """Compute the increments to job totals for intervals that are new or have their first on-time delivery.

    The state holds one row per interval, with the timestamps of the first and last batches that contained it.
    Partial aggregation reduces heavy duplication map-side, whereas streaming ``dropDuplicates`` would shuffle
    all copies to one task.
    """

    def batch_time_range(condition: Column) -> Column:
        batch_time = when(condition, col("batch_time"))
        return array(F.min(batch_time), F.max(batch_time))

    is_on_time = micros_between(col("end_time"), col("received_at")) <= HOUR
    deliveries = intervals.select(
        *_INTERVAL_KEYS, "received_at", current_timestamp().alias("batch_time")
    )
    state = deliveries.groupBy(*_INTERVAL_KEYS).agg(
        batch_time_range(lit(True)).alias("any"),
        batch_time_range(is_on_time).alias("timely"),
    )

    current_batch_range = array_repeat(current_timestamp(), 2)
    is_new = col("any") == current_batch_range
    is_newly_on_time = col("timely") == current_batch_range
    is_open = col("end_time").isNull()
    return state.filter(is_new | is_newly_on_time).select(
        "job_id",
        is_new.cast("long").alias("n_intervals"),
        (is_new & is_open).cast("long").alias("n_open"),
        ((is_new & ~is_open).cast("long") - is_newly_on_time.cast("long")).alias(
            "n_late"
        ),
        zeroifnull(when(is_new, interval_micros()))
        .cast("decimal(38)")
        .alias("work_micros"),
    )
