"""Measure workers' time on site from GPS pings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fieldclock.operators.durations import filter_work_intervals
from fieldclock.operators.geofence import (
    MAX_GAP_MINUTES,
    build_job_geofences,
    match_pings_to_geofences,
    compute_time_on_site,
)
from fieldclock.operators.intervals import summarize_points
from fieldclock.sources.tables import read_table


def geofence_work_clock(
    spark: SparkSession, data_dir: str, *, max_gap_minutes: float = MAX_GAP_MINUTES
) -> DataFrame:
    """Compute each job's time on site, starting at the first geofence entry, and join its recorded hours."""
    recorded_hours = read_table(spark, data_dir, "jobs").select("job_id", "work_time")
    return compute_time_on_site(
        _read_located_pings(spark, data_dir), max_gap_minutes
    ).join(recorded_hours, "job_id")


def work_interval_gps_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the GPS pings in each logged work interval to check whether the worker was on site."""
    return summarize_points(
        filter_work_intervals(read_table(spark, data_dir, "time_log")),
        _read_located_pings(spark, data_dir),
        keys=["job_id", "worker_id"],
        time="ping_time",
        sums={"n_pings": lit(1), "n_inside": col("is_inside").cast("int")},
        maxima={"max_distance_m": col("distance_m")},
    )


def _read_located_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    geofences = build_job_geofences(
        read_table(spark, data_dir, "jobs"), read_table(spark, data_dir, "well_sites")
    )
    return match_pings_to_geofences(read_table(spark, data_dir, "gps_pings"), geofences)
