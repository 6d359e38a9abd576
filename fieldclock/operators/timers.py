"""Detect work timers that were never stopped and impute their end times."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lead, lit, row_number, when

from fieldclock.domain import WORK
from fieldclock.functions.times import MINUTE, hour_number, interval_micros
from fieldclock.operators.frames import join_null_safe
from fieldclock.sources.workspace import materialize

CLOSED_COPY = "closed_copy"
NEXT_ACTIVITY = "next_activity"
TICKET_CLOSED = "ticket_closed"
NO_SOURCE = "none"

_WORKER_KEYS = ["job_id", "worker_id"]
_TIMER_KEYS = [*_WORKER_KEYS, "start_time"]


def estimate_end_times(
    time_log: DataFrame, jobs: DataFrame, max_hours: float
) -> DataFrame:
    """Return one row per open timer with its estimated ``end_time``, ``end_source`` and ``recovered_minutes``."""
    start = col("start_time")

    def valid_end_or_null(column: str) -> Column:
        return when(
            (col(column) > start) & (col(column) - start <= timedelta(hours=max_hours)),
            col(column),
        )

    candidates = {
        CLOSED_COPY: col("closed_at"),
        NEXT_ACTIVITY: valid_end_or_null("next_start"),
        TICKET_CLOSED: valid_end_or_null("complete_date"),
    }
    source = coalesce(
        *(when(end.isNotNull(), name) for name, end in candidates.items()),
        lit(NO_SOURCE)
    )
    return (
        _open_timers(time_log)
        .join(jobs.select("job_id", "complete_date"), "job_id", "left")
        .select(
            *_TIMER_KEYS,
            coalesce(*candidates.values()).alias("end_time"),
            source.alias("end_source")
        )
        .withColumn(
            "recovered_minutes",
            when(_is_estimate(), interval_micros() / MINUTE).otherwise(0.0),
        )
    )


def impute_end_times(time_log: DataFrame, timers: DataFrame) -> DataFrame:
    """Fill missing end times from ``timers``, add ``end_source``, and drop open rows that have a closed duplicate."""
    is_open = (
        _is_open_work() & col("job_id").isNotNull() & col("start_time").isNotNull()
    )
    imputed = (
        join_null_safe(time_log.filter(is_open).drop("end_time"), timers, _TIMER_KEYS)
        .filter(col("end_source") != CLOSED_COPY)
        .select(
            *time_log.columns,
            when(_is_estimate(), col("end_source")).alias("end_source")
        )
    )
    return time_log.filter(~is_open).unionByName(imputed, allowMissingColumns=True)


def _open_timers(time_log: DataFrame) -> DataFrame:
    """Return each open timer with the end time of any closed duplicate and the worker's ``next_start`` on that job.

    To avoid skew from long-running tickets, start times are sorted within hourly buckets, and only each
    bucket's first start is sorted across buckets.
    """
    start = col("start_time")
    end = col("end_time")
    hour_window = Window.partitionBy(*_WORKER_KEYS, "hour").orderBy(start)
    starts = (
        time_log.dropna(subset=["job_id", "start_time"])
        .groupBy(*_TIMER_KEYS, hour_number(start).alias("hour"))
        .agg(
            bool_or(_is_open_work()).alias("is_open"),
            F.max(when((col("time_type") == WORK) & (end >= start), end)).alias(
                "closed_at"
            ),
        )
        .withColumns(
            {
                "next_start": lead(start).over(hour_window),
                "opens_hour": row_number().over(hour_window) == 1,
            }
        )
    )
    starts = materialize(starts.filter("is_open OR opens_hour"))
    later_start = (
        lead(start)
        .over(Window.partitionBy(*_WORKER_KEYS).orderBy("hour"))
        .alias("in_later_hour")
    )
    hour_buckets = starts.filter("opens_hour").select(
        *_WORKER_KEYS, "hour", later_start
    )
    timers = join_null_safe(
        starts.filter("is_open"), hour_buckets, [*_WORKER_KEYS, "hour"]
    )
    return timers.select(
        *_TIMER_KEYS,
        "closed_at",
        coalesce("next_start", "in_later_hour").alias("next_start")
    )


def _is_open_work() -> Column:
    return col("time_type").eqNullSafe(WORK) & col("end_time").isNull()


def _is_estimate() -> Column:
    return col("end_source").isin(NEXT_ACTIVITY, TICKET_CLOSED)
