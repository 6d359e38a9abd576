"""Reconcile recorded job hours against the time log and diagnose mismatches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
)

from fieldclock.domain import LOGGED_TIME_EQUIPMENT, TOLERANCE_HOURS
from fieldclock.functions.times import (
    MINUTE,
    interval_micros,
    month_start,
    sum_whole_minutes,
)
from fieldclock.operators.cleaning import has_recorded_hours
from fieldclock.operators.durations import (
    minutes_excluding_days,
    summarize_time_log,
    with_delta,
    filter_work_intervals,
    work_minutes,
)
from fieldclock.operators.geofence import (
    MAX_GAP_MINUTES,
    build_job_geofences,
    match_pings_to_geofences,
    compute_time_on_site,
)
from fieldclock.operators.intervals import summarize_interval_union
from fieldclock.sources.tables import read_table
from fieldclock.sources.workspace import materialize


def duration_deltas(
    spark: SparkSession, data_dir: str, *, tolerance: float = TOLERANCE_HOURS
) -> DataFrame:
    """Compute the difference between recorded hours and logged work for each completed job.

    ``is_reconciled`` is one-sided and fails only when logged time is too low; ``is_close`` is two-sided.
    """
    jobs = read_table(spark, data_dir, "jobs", has_recorded_hours())
    jobs_with_minutes = jobs.join(
        work_minutes(read_table(spark, data_dir, "time_log")), "job_id", "left"
    )
    return with_delta(
        jobs_with_minutes.select("job_id", "work_time", "total_time")
    ).withColumns(
        {
            "is_reconciled": col("delta") < tolerance,
            "is_close": F.abs("delta") < tolerance,
        }
    )


def jobs_without_open_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs that have no open timers."""
    log_summary = summarize_time_log(read_table(spark, data_dir, "time_log"))
    return (
        read_table(spark, data_dir, "jobs")
        .join(log_summary, "job_id", "left")
        .filter(~col("has_open_timer").eqNullSafe(True))
        .select(
            "job_id",
            "status",
            "equipment_name",
            "business_equipment_id",
            "work_time",
            "created_date",
            coalesce("n_log_rows", lit(0)).alias("n_log_rows"),
        )
    )


def reconciliation_summary(
    spark: SparkSession, data_dir: str, *, tolerance: float = TOLERANCE_HOURS
) -> DataFrame:
    """Count mismatches between recorded and logged hours among jobs with no open timers."""
    is_in_scope = (
        col("business_equipment_id").isin(*LOGGED_TIME_EQUIPMENT)
        & col("total_time").isNotNull()
    )
    return (
        _join_jobs_with_log_summary(spark, data_dir)
        .filter(is_in_scope)
        .agg(
            count("*").alias("n_jobs"),
            *_mismatch_counts(tolerance),
            count_if(col("closed_delta") < -tolerance).alias("n_under"),
        )
        .withColumn("over_share", try_divide("n_over", "n_closed"))
    )


def reconciliation_by_month(
    spark: SparkSession, data_dir: str, *, tolerance: float = TOLERANCE_HOURS
) -> DataFrame:
    """Aggregate mismatches by month to show whether they are concentrated in the platform's early history."""
    return (
        _join_jobs_with_log_summary(spark, data_dir)
        .filter(col("created_date").isNotNull())
        .groupBy(month_start(col("created_date")).alias("month_start"))
        .agg(
            count("*").alias("n_jobs"),
            count_if(col("total_time").isNull()).alias("n_unlogged"),
            *_mismatch_counts(tolerance),
            avg((col("closed_delta") > tolerance).cast("int")).alias("over_share"),
            avg(F.abs("closed_delta")).alias("mean_abs_delta"),
        )
    )


def mismatch_causes(
    spark: SparkSession, data_dir: str, *, tolerance: float = TOLERANCE_HOURS
) -> DataFrame:
    """Flag time log quality issues for each job with a duration mismatch. If no flag is set, the cause is unknown."""
    start = col("start_time")
    end = col("end_time")
    intervals = _materialize_distinct_intervals(spark, data_dir)
    is_bounded = start.isNotNull() & end.isNotNull()
    minutes = sum_whole_minutes(interval_micros(), col("n_copies"))
    quality_flags = intervals.groupBy("job_id").agg(
        minutes_excluding_days(minutes).alias("total_time"),
        bool_or(~is_bounded).alias("has_missing_bound"),
        bool_or(is_bounded & (end < start)).alias("has_negative"),
        bool_or(is_bounded & (col("n_copies") > 1)).alias("has_repeat"),
        (minutes != minutes_excluding_days(minutes)).alias("wraps_day"),
    )
    jobs = read_table(spark, data_dir, "jobs", has_recorded_hours())
    return (
        with_delta(jobs.join(quality_flags, "job_id"))
        .filter(F.abs("delta") > tolerance)
        .join(summarize_interval_union(intervals, "job_id"), "job_id", "left")
        .select(
            "job_id",
            "delta",
            "has_missing_bound",
            "has_negative",
            "has_repeat",
            "has_overlap",
            "wraps_day",
        )
        .fillna(False, ["has_overlap"])
    )


def compare_duration_sources(
    spark: SparkSession, data_dir: str, *, tolerance: float = TOLERANCE_HOURS
) -> DataFrame:
    """Compare each duration measure with recorded hours by job type to find the closest substitute.

    ``total_time``, ``full_minutes`` and ``net_minutes`` come from the time log, and ``inside_minutes`` from
    GPS. Each measure is evaluated only on jobs where it is non-null.
    """
    recorded_jobs = read_table(spark, data_dir, "jobs", has_recorded_hours())
    jobs = materialize(
        recorded_jobs.select("job_id", "site_id", "equipment_name", "work_time")
    )
    intervals = _materialize_distinct_intervals(spark, data_dir)
    full_minutes = sum_whole_minutes(interval_micros(), col("n_copies")).alias(
        "full_minutes"
    )
    geofences = build_job_geofences(jobs, read_table(spark, data_dir, "well_sites"))
    located_pings = match_pings_to_geofences(
        read_table(spark, data_dir, "gps_pings"), geofences
    )
    job_durations = (
        jobs.join(intervals.groupBy("job_id").agg(full_minutes), "job_id", "left")
        .join(summarize_interval_union(intervals, "job_id"), "job_id", "left")
        .join(compute_time_on_site(located_pings, MAX_GAP_MINUTES), "job_id", "left")
        .withColumns(
            {
                "total_time": minutes_excluding_days(col("full_minutes")),
                "net_minutes": col("net_micros") / MINUTE,
            }
        )
    )
    measure_cols = ["total_time", "full_minutes", "net_minutes", "inside_minutes"]
    # Compare in minutes to avoid rounding error when the difference is exactly a quarter hour.
    delta_minutes = col("work_time") * 60 - col("minutes")
    return (
        job_durations.unpivot(
            ["equipment_name", "work_time"], measure_cols, "measure", "minutes"
        )
        .dropna(subset=["minutes"])
        .groupBy("equipment_name", "measure")
        .agg(
            count("*").alias("n_jobs"),
            (avg(delta_minutes) / 60).alias("mean_delta"),
            (avg(F.abs(delta_minutes)) / 60).alias("mean_abs_delta"),
            avg((F.abs(delta_minutes) < tolerance * 60).cast("int")).alias(
                "close_share"
            ),
        )
    )


def _materialize_distinct_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each job's distinct work intervals with ``n_copies`` so the log is scanned only once."""
    work_intervals = filter_work_intervals(read_table(spark, data_dir, "time_log"))
    return materialize(
        work_intervals.groupBy("job_id", "start_time", "end_time").agg(
            count("*").alias("n_copies")
        )
    )


def _join_jobs_with_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join jobs that have recorded hours to their log summary. ``closed_delta`` is null if any timer is open."""
    jobs = read_table(spark, data_dir, "jobs", has_recorded_hours())
    jobs_with_delta = with_delta(
        jobs.join(
            summarize_time_log(read_table(spark, data_dir, "time_log")),
            "job_id",
            "left",
        )
    )
    return jobs_with_delta.withColumn(
        "closed_delta", when(~col("has_open_timer"), col("delta"))
    )


def _mismatch_counts(tolerance: float) -> list[Column]:
    return [
        count_if(col("total_time").isNotNull() & col("has_open_timer")).alias("n_open"),
        count("closed_delta").alias("n_closed"),
        count_if(col("closed_delta") > tolerance).alias("n_over"),
    ]
