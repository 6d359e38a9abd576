"""Detect jobs that exceed their expected duration, using the time log or GPS data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    greatest,
    lit,
    percentile_approx,
    when,
)

from fieldclock import domain
from fieldclock.cohorts import SLICKLINE, Cohort
from fieldclock.functions.times import (
    HOUR,
    interval_micros,
    micros_between,
    sum_micros,
    timestamp_literal,
)
from fieldclock.operators.cleaning import (
    expected_hours,
    is_complete,
    with_expected_hours,
)
from fieldclock.operators.durations import filter_work_intervals
from fieldclock.plans.site_presence import geofence_work_clock
from fieldclock.plans.time_log import QUANTILE_ACCURACY
from fieldclock.predictor import Predictor
from fieldclock.session import run_concurrently
from fieldclock.sources.tables import read_table
from fieldclock.sources.workspace import materialize, new_folder


def overrun_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    yellow_factor: float = domain.YELLOW_FACTOR,
    red_factor: float = domain.RED_FACTOR,
) -> DataFrame:
    """Flag in-progress and completed jobs as green, yellow or red by their ratio of logged to expected hours.

    For an in-progress job, an open interval counts up to the latest timestamp in the log. For a completed
    job, it is treated as a timer left running by mistake and contributes no time.
    """
    jobs = read_table(spark, data_dir, "jobs")
    time_log = read_table(spark, data_dir, "time_log")
    latest_time = timestamp_literal(
        time_log.agg(greatest(F.max("start_time"), F.max("end_time"))).first()[0]
    )
    open_micros = when(
        col("end_time").isNull(), micros_between(col("start_time"), latest_time)
    )
    work_totals = (
        filter_work_intervals(time_log)
        .filter(col("start_time").isNotNull())
        .select("job_id", "start_time", "end_time")
        .distinct()
        .groupBy("job_id")
        .agg(
            sum_micros(greatest(interval_micros(), lit(0))).alias("closed"),
            sum_micros(greatest(open_micros, lit(0))).alias("running"),
        )
    )
    total_micros = col("closed") + when(is_complete(), 0).otherwise(col("running"))
    hours = col("worked_hours")
    expected = col("expected_hours")
    return (
        with_expected_hours(jobs, expected_hours(jobs))
        .filter(col("status").isin(domain.IN_PROGRESS, domain.COMPLETE))
        .join(work_totals, "job_id")
        .withColumn("worked_hours", total_micros / HOUR)
        .select(
            "job_id",
            "status",
            expected,
            hours,
            _alert_level(hours, expected, yellow_factor, red_factor),
        )
    )


def geofence_overrun_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    predictor_dir: str | None = None,
    yellow_factor: float = domain.YELLOW_FACTOR,
    red_factor: float = domain.RED_FACTOR,
    slickline: Cohort = SLICKLINE,
) -> DataFrame:
    """Flag each GPS-tracked slickline and water job by its ratio of hours inside the geofence to predicted hours.

    A long slickline job is not flagged if the amount charged predicts that duration. Loads the predictor from
    ``predictor_dir``, or trains one if none exists.
    """
    predictor_dir = predictor_dir or new_folder(spark, "predictor")
    jobs = read_table(spark, data_dir, "jobs").filter(
        col("equipment_name").isin(*domain.MAIN_JOB_TYPES)
    )
    on_site_times = geofence_work_clock(spark, data_dir).select(
        "job_id", "clock_start", "inside_minutes"
    )
    predictor, tracked_jobs = run_concurrently(
        spark,
        lambda: Predictor.load_or_train(spark, data_dir, predictor_dir, slickline),
        lambda: materialize(
            jobs.select("job_id", *Predictor.INPUT_COLUMNS).join(
                on_site_times, "job_id"
            )
        ),
    )
    hours = col("inside_minutes") / 60
    predicted = col("predicted_hours")
    return predictor.predict(
        tracked_jobs, ["job_id", "equipment_name", "clock_start", "inside_minutes"]
    ).select(
        "job_id",
        "equipment_name",
        "clock_start",
        "method",
        predicted,
        hours.alias("on_site_hours"),
        _alert_level(hours, predicted, yellow_factor, red_factor),
    )


def approx_overrun_thresholds(
    spark: SparkSession,
    data_dir: str,
    *,
    yellow_quantile: float = 0.8,
    red_quantile: float = 0.95,
) -> DataFrame:
    """Estimate alert thresholds per equipment. By default, about 20% of completed jobs exceed yellow and 5% red."""
    jobs = read_table(spark, data_dir, "jobs")
    work = filter_work_intervals(read_table(spark, data_dir, "time_log"))
    logged_hours = work.groupBy("job_id").agg(
        (sum_micros(interval_micros()) / HOUR).alias("logged_hours")
    )
    ratio = col("logged_hours") / col("expected_hours")
    thresholds = percentile_approx(
        ratio, [yellow_quantile, red_quantile], QUANTILE_ACCURACY
    )
    return (
        with_expected_hours(jobs, expected_hours(jobs))
        .filter(is_complete())
        .join(logged_hours.filter(col("logged_hours") > 0), "job_id")
        .groupBy(*domain.EQUIPMENT_GROUP)
        .agg(
            count("*").alias("n_jobs"),
            first("expected_hours").alias("expected_hours"),
            thresholds[0].alias("yellow_factor"),
            thresholds[1].alias("red_factor"),
        )
    )


def _alert_level(
    hours: Column, expected: Column, yellow_factor: float, red_factor: float
) -> Column:
    """Return the alert level (green, yellow or red), or null if ``expected`` is null or not positive."""
    level = when(hours > red_factor * expected, "red").when(
        hours > yellow_factor * expected, "yellow"
    )
    return when(expected > 0, level.otherwise("green")).alias("alert_level")
