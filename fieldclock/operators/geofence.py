"""Match GPS pings to the circular geofence around each job site."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lead, lit, when

from fieldclock.functions.geo import great_circle_metres
from fieldclock.functions.times import MINUTE, hour_number, micros_between, sum_micros
from fieldclock.operators.frames import salted_join

# Gaps longer than this between consecutive pings don't count as time on site.
MAX_GAP_MINUTES = 15


def build_job_geofences(jobs: DataFrame, well_sites: DataFrame) -> DataFrame:
    """Return each job's geofence centre and radius, skipping sites with a null latitude, longitude or radius."""
    geofences = well_sites.select(
        "site_id",
        col("latitude").alias("site_latitude"),
        col("longitude").alias("site_longitude"),
        "fence_radius_m",
    )
    return (
        jobs.select("job_id", "site_id")
        .join(geofences.dropna(), "site_id")
        .drop("site_id")
    )


def match_pings_to_geofences(pings: DataFrame, geofences: DataFrame) -> DataFrame:
    """Join valid, deduplicated pings to their geofences, adding ``distance_m``, ``is_inside`` and ``hour``.

    The result is partitioned by job and hour to avoid skew from jobs with very many pings.
    """
    valid_pings = (
        pings.select("job_id", "worker_id", "ping_time", "latitude", "longitude")
        .dropna(subset=["job_id", "ping_time", "latitude", "longitude"])
        .distinct()
        .withColumn("hour", hour_number(col("ping_time")))
    )
    distance = great_circle_metres(
        *map(col, ("latitude", "longitude", "site_latitude", "site_longitude"))
    )
    return (
        salted_join(valid_pings, geofences, "job_id", "hour")
        .withColumn("distance_m", distance)
        .withColumn("is_inside", col("distance_m") <= col("fence_radius_m"))
        .select("job_id", "worker_id", "hour", "ping_time", "distance_m", "is_inside")
    )


def compute_time_on_site(matched_pings: DataFrame, max_gap_minutes: float) -> DataFrame:
    """Compute each job's first and last time on site, geofence exit count and minutes on site.

    Jobs with no pings inside their geofence are omitted. A timestamp is inside if any ping at that timestamp is.
    The gap between two consecutive inside timestamps counts unless it exceeds ``max_gap_minutes``.
    Timestamps are first merged into hourly segments, which are then merged per job by the same rule.
    """

    def merge_segments(segments: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("first_time")
        next_segment_cols = {
            "gap": micros_between(col("last_time"), lead("first_time").over(window)),
            "resumes_inside": lead(
                col("first_time").eqNullSafe(col("clock_start"))
            ).over(window),
        }
        ends_inside = col("last_time") == col("last_inside")
        is_on_site_gap = (
            ends_inside
            & col("resumes_inside")
            & (col("gap") <= max_gap_minutes * MINUTE)
        )
        return (
            segments.withColumns(next_segment_cols)
            .groupBy(*keys)
            .agg(
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
                F.min("clock_start").alias("clock_start"),
                F.max("last_inside").alias("last_inside"),
                F.sum("n_inside").alias("n_inside"),
                (
                    F.sum("n_exits") + count_if(ends_inside & ~col("resumes_inside"))
                ).alias("n_exits"),
                (F.sum("micros") + sum_micros(when(is_on_site_gap, col("gap")))).alias(
                    "micros"
                ),
            )
        )

    inside_time = F.max(when(col("is_inside"), col("ping_time")))
    per_timestamp_df = matched_pings.groupBy(
        "job_id", "hour", col("ping_time").alias("first_time")
    ).agg(
        F.max("ping_time").alias("last_time"),
        inside_time.alias("clock_start"),
        inside_time.alias("last_inside"),
        inside_time.isNotNull().cast("int").alias("n_inside"),
        lit(0).alias("n_exits"),
        lit(0).alias("micros"),
    )
    jobs = merge_segments(
        merge_segments(per_timestamp_df, "job_id", "hour"), "job_id"
    ).filter(col("n_inside") > 0)
    return jobs.withColumn("inside_minutes", col("micros") / MINUTE).drop(
        "first_time", "last_time", "micros"
    )
