"""Aggregate the time log to one row per job.

The log is always aggregated before it is joined to the jobs. A heavily skewed job ID is therefore
pre-aggregated map-side and reaches the join as a single row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, lit, pmod, when

from fieldclock.domain import WORK
from fieldclock.functions.times import (
    MINUTES_PER_DAY,
    interval_micros,
    sum_whole_minutes,
)


def filter_work_intervals(time_log: DataFrame) -> DataFrame:
    """Return the work intervals that have a job ID, excluding time types such as driving, hauling and waiting."""
    return time_log.filter((col("time_type") == WORK) & col("job_id").isNotNull())


def minutes_excluding_days(full_minutes: Column) -> Column:
    """Return a duration in minutes modulo 24 hours, discarding whole days."""
    return pmod(full_minutes, lit(MINUTES_PER_DAY))


def work_minutes(time_log: DataFrame) -> DataFrame:
    """Compute ``n_intervals``, ``full_minutes`` and ``total_time`` for every job with a work interval.

    Durations are summed as logged and then rounded down; an interval with a null start or end adds no time.
    ``total_time``, the value used in data cleaning, is ``full_minutes`` excluding whole days.
    """
    return (
        filter_work_intervals(time_log)
        .groupBy("job_id")
        .agg(
            count("*").alias("n_intervals"),
            sum_whole_minutes(interval_micros()).alias("full_minutes"),
        )
        .withColumn("total_time", minutes_excluding_days(col("full_minutes")))
    )


def summarize_time_log(time_log: DataFrame) -> DataFrame:
    """Compute ``n_log_rows``, ``has_open_timer`` and ``total_time`` (null if no work was logged) per job."""
    is_work = col("time_type") == WORK
    minutes = sum_whole_minutes(when(is_work, interval_micros()))
    return (
        time_log.filter(col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(
            count("*").alias("n_log_rows"),
            bool_or(col("end_time").isNull()).alias("has_open_timer"),
            when(bool_or(is_work), minutes_excluding_days(minutes)).alias("total_time"),
        )
    )


def with_delta(jobs: DataFrame) -> DataFrame:
    """Add ``total_time_hrs`` (logged hours) and ``delta`` (recorded ``work_time`` minus logged hours)."""
    logged_hours = col("total_time") / 60
    return jobs.withColumns(
        {"total_time_hrs": logged_hours, "delta": col("work_time") - logged_hours}
    )
