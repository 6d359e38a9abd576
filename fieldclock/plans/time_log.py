"""Durations, data quality checks and summaries for the time log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    date_format,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from fieldclock.domain import TIME_TYPES
from fieldclock.functions.times import (
    DAY,
    MINUTE,
    interval_micros,
    month_start,
    sum_micros,
)
from fieldclock.operators.durations import filter_work_intervals, work_minutes
from fieldclock.operators.frames import join_null_safe, fill_missing_labels
from fieldclock.operators.intervals import summarize_interval_union
from fieldclock.operators.timers import estimate_end_times, impute_end_times
from fieldclock.session import run_concurrently
from fieldclock.sources import schemas
from fieldclock.sources.tables import read_table, write_table
from fieldclock.sources.workspace import materialize, materialize_summary, new_folder

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1/10,000.
QUANTILE_ACCURACY = 10_000


def job_work_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each job's work intervals as logged, in whole minutes."""
    return work_minutes(read_table(spark, data_dir, "time_log"))


def net_work_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net work time per job across all workers, counting overlapping and duplicate intervals once."""
    interval_summary = summarize_interval_union(
        filter_work_intervals(read_table(spark, data_dir, "time_log")), "job_id"
    )
    return interval_summary.select(
        "job_id",
        "n_stretches",
        (col("net_micros") / MINUTE).alias("net_minutes"),
        (col("gross_micros") / MINUTE).alias("gross_minutes"),
        "first_start",
        "last_end",
    )


def minutes_by_time_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each job's logged minutes by time type: work, en route, haul, waiting and other."""
    time_type = col("time_type")
    type_conditions = {
        f"{name.lower().replace(' ', '_')}_minutes": time_type == name
        for name in TIME_TYPES
    }
    type_conditions["other_minutes"] = _has_unknown_type()
    totals = {
        name: sum_micros(when(condition, col("micros")))
        for name, condition in type_conditions.items()
    }
    return (
        read_table(spark, data_dir, "time_log")
        .filter(col("job_id").isNotNull() & (col("end_time") >= col("start_time")))
        .select(
            "job_id",
            "time_type",
            "worker_id",
            "start_time",
            interval_micros().alias("micros"),
        )
        .distinct()
        .groupBy("job_id")
        .agg(
            *[(total / MINUTE).alias(name) for name, total in totals.items()],
            try_divide(totals["work_minutes"], sum(totals.values())).alias(
                "work_share"
            ),
        )
    )


def audit_time_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count failures per data quality check and write the log's rows to ``passed`` or ``quarantine``.

    Quarantined rows list every failed check in ``reasons``. Identical rows are written once, with ``n_copies``.
    """
    output_dir = output_dir or new_folder(spark, "log-audit")
    time_log = read_table(spark, data_dir, "time_log")
    logged_jobs = time_log.select("job_id").dropna().distinct()
    unknown_jobs = logged_jobs.join(
        read_table(spark, data_dir, "jobs"), "job_id", "left_anti"
    )
    deduplicated_log = materialize(
        time_log.groupBy(*schemas.TIME_SHEET.names)
        .agg(F.min("received_at").alias("received_at"), count("*").alias("n_sent"))
        .join(
            materialize(unknown_jobs.withColumn("is_unknown", lit(True))),
            "job_id",
            "left",
        )
    )
    checks = {
        "no_job_id": col("job_id").isNull(),
        "unknown_job": col("is_unknown"),
        "unknown_type": _has_unknown_type(),
        "no_start": col("start_time").isNull(),
        "no_end": col("end_time").isNull(),
        "negative": col("end_time") < col("start_time"),
        "day_or_longer": interval_micros() >= DAY,
        "resent": col("is_resent"),
    }
    is_invalid = greatest(*checks.values())
    reasons = array_compact(
        array(*[when(condition, name) for name, condition in checks.items()])
    )
    first_occurrences = deduplicated_log.withColumns(
        {"n_copies": lit(1), "is_resent": lit(False)}
    )
    invalid_rows = first_occurrences.filter(is_invalid).unionByName(
        _find_duplicate_rows(time_log, deduplicated_log), allowMissingColumns=True
    )
    invalid_rows = invalid_rows.select(
        *time_log.columns, "n_copies", reasons.alias("reasons")
    )
    quarantine, _, n_total_rows = run_concurrently(
        spark,
        lambda: write_table(invalid_rows, output_dir, "quarantine"),
        lambda: write_table(
            first_occurrences.filter(~is_invalid).select(time_log.columns),
            output_dir,
            "passed",
        ),
        time_log.count,
    )
    failure_counts = (
        quarantine.withColumn("check_name", explode("reasons"))
        .groupBy("check_name")
        .agg(
            F.sum("n_copies").alias("n_rows"), count_distinct("job_id").alias("n_jobs")
        )
    )
    report = fill_missing_labels(
        failure_counts, "check_name", list(checks), ["n_rows", "n_jobs"]
    )
    return report.withColumn("row_share", try_divide("n_rows", lit(n_total_rows)))


def close_open_timers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_hours: float = 24,
) -> DataFrame:
    """Impute end times for open work timers and write the updated log to ``repaired_time_log``.

    Use the end time of a closed duplicate if one exists. Otherwise, fall back to the start of the worker's next
    activity on the job, then to the job's completion time. Fallbacks must be within ``max_hours`` of the timer's start.
    """
    output_dir = output_dir or new_folder(spark, "timers")
    time_log = read_table(spark, data_dir, "time_log")
    timers = write_table(
        estimate_end_times(time_log, read_table(spark, data_dir, "jobs"), max_hours),
        output_dir,
        "timers",
    )
    write_table(impute_end_times(time_log, timers), output_dir, "repaired_time_log")
    return timers


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct jobs, workers and sites in the log per month, and overall by merging the HLL sketches."""
    time_log = read_table(spark, data_dir, "time_log").withColumn(
        "month", month_start(col("start_time"))
    )
    time_log = time_log.filter(col("start_time").isNotNull())

    def build_sketch(column: str, alias: str) -> Column:
        return hll_sketch_agg(column, _SKETCH_BITS).alias(alias)

    log_sketches = time_log.groupBy("month").agg(
        count("*").alias("n_rows"),
        build_sketch("job_id", "approx_jobs"),
        build_sketch("worker_id", "approx_workers"),
    )
    site_sketches = (
        time_log.select("month", "job_id")
        .distinct()
        .join(read_table(spark, data_dir, "jobs"), "job_id")
        .groupBy("month")
        .agg(build_sketch("site_id", "approx_sites"))
    )
    sketch_cols = ["approx_jobs", "approx_workers", "approx_sites"]
    monthly_sketches = materialize_summary(
        log_sketches.join(site_sketches, "month", "left")
    )
    overall_sketches = monthly_sketches.agg(
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        *[hll_union_agg(c).alias(c) for c in sketch_cols],
    )
    return monthly_sketches.unionByName(
        overall_sketches, allowMissingColumns=True
    ).select(
        coalesce(date_format("month", "yyyy-MM"), lit("all")).alias("period_name"),
        "n_rows",
        *[
            coalesce(hll_sketch_estimate(name), lit(0)).alias(name)
            for name in sketch_cols
        ],
    )


def approx_interval_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of interval duration by time type and month."""
    minutes = interval_micros() / MINUTE
    percentiles = (50, 90, 99)
    return (
        read_table(spark, data_dir, "time_log")
        .filter(
            col("time_type").isin(*TIME_TYPES) & (col("end_time") >= col("start_time"))
        )
        .groupBy("time_type", month_start(col("start_time")).alias("month_start"))
        .agg(
            count("*").alias("n_intervals"),
            percentile_approx(
                minutes, [p / 100 for p in percentiles], QUANTILE_ACCURACY
            ).alias("quantiles"),
            F.max(minutes).alias("max_minutes"),
        )
        .select(
            "time_type",
            "month_start",
            "n_intervals",
            *[
                col("quantiles")[i].alias(f"p{percentile}_minutes")
                for i, percentile in enumerate(percentiles)
            ],
            "max_minutes",
        )
    )


def _has_unknown_type() -> Column:
    return col("time_type").isNull() | ~col("time_type").isin(*TIME_TYPES)


def _find_duplicate_rows(time_log: DataFrame, deduplicated_log: DataFrame) -> DataFrame:
    """Return duplicate rows with their count in ``n_copies``, excluding the first occurrence received."""
    duplicate_groups = deduplicated_log.filter(col("n_sent") > 1).withColumnRenamed(
        "received_at", "first_received"
    )
    has_first_occurrence = bool_or(col("received_at") == col("first_received"))
    return (
        join_null_safe(
            time_log, materialize(duplicate_groups), schemas.TIME_SHEET.names
        )
        .groupBy(*time_log.columns, "is_unknown")
        .agg(
            (count("*") - has_first_occurrence.cast("int")).alias("n_copies"),
            lit(True).alias("is_resent"),
        )
        .filter(col("n_copies") > 0)
    )
