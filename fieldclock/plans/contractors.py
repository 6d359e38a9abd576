"""Benchmark contractors against the mean hours for comparable jobs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    desc,
    row_number,
    sqrt,
)

from fieldclock.cohorts import COHORTS, read_cleaned_jobs
from fieldclock.functions import stats
from fieldclock.functions.times import month_start
from fieldclock.models.effects import crossed_effects
from fieldclock.models.segments import with_segments
from fieldclock.operators.cleaning import trim_recorded_hours
from fieldclock.operators.frames import union_all
from fieldclock.operators.ordering import with_rank
from fieldclock.session import map_concurrently
from fieldclock.sources.tables import read_table
from fieldclock.sources.workspace import (
    materialize_lookup,
    materialize,
    materialize_summary,
)

_CONTRACTOR_KEYS = ("equipment_name", "contractor_id")


def contractor_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank contractors per job type by ``hours_index``, the ratio of actual to expected hours for their equipment."""
    totals = materialize_summary(
        trim_recorded_hours(read_table(spark, data_dir, "jobs"))
        .groupBy(*_CONTRACTOR_KEYS)
        .agg(
            count("*").alias("n_jobs"),
            F.sum("work_time").alias("hours"),
            _hours_index(),
        )
    )
    type_mean = stats.ratio_of_sums(col("hours"), col("n_jobs")).alias(
        "type_mean_hours"
    )
    sort_keys = [F.round("hours_index", 9).asc_nulls_last(), "contractor_id"]
    return (
        with_rank(
            totals.dropna(subset=["contractor_id"]),
            ["equipment_name"],
            sort_keys,
            is_summary=True,
        )
        .join(
            materialize_lookup(totals.groupBy("equipment_name").agg(type_mean)),
            "equipment_name",
        )
        .join(read_table(spark, data_dir, "contractors"), "contractor_id", "left")
        .select(
            *_CONTRACTOR_KEYS,
            "contractor_name",
            "n_jobs",
            (col("hours") / col("n_jobs")).alias("mean_hours"),
            "type_mean_hours",
            "hours_index",
            col("rank_no").cast("int"),
        )
    )


def recommend_contractors(
    spark: SparkSession, data_dir: str, *, min_jobs: int = 5, n_recommended: int = 3
) -> DataFrame:
    """Return the fastest known contractors per job type and region, among those with at least ``min_jobs`` there."""
    market_keys = ["equipment_name", "business_region_id"]
    # Filtering on the rank lets Spark keep only the top N rows of each partition before the shuffle.
    rank_window = Window.partitionBy(*market_keys).orderBy(
        F.round("hours_index", 9), desc("n_jobs"), "contractor_id"
    )
    return (
        trim_recorded_hours(read_table(spark, data_dir, "jobs"))
        .dropna(subset=market_keys)
        .groupBy(*market_keys, "contractor_id")
        .agg(
            count("*").alias("n_jobs"),
            F.sum("work_time_mean").alias("expected_hours"),
            _hours_index(),
        )
        .filter((col("n_jobs") >= min_jobs) & (col("expected_hours") > 0))
        .join(read_table(spark, data_dir, "contractors"), "contractor_id")
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= n_recommended)
        .select(
            *market_keys,
            "rank_no",
            "contractor_id",
            "contractor_name",
            "n_jobs",
            "hours_index",
        )
    )


def slow_contractor_trends(
    spark: SparkSession, data_dir: str, *, threshold: float = 2
) -> DataFrame:
    """Find runs of consecutive months in which a contractor was significantly slower than average.

    Each job's hours are converted to a z-score within its equipment group. A month is slow if the mean z-score
    is more than ``threshold`` standard errors above zero.
    """
    z_score = (col("work_time") - col("work_time_mean")) / col("work_time_std")
    contractor_window = Window.partitionBy(*_CONTRACTOR_KEYS).orderBy("month")
    return (
        trim_recorded_hours(read_table(spark, data_dir, "jobs"))
        .filter(col("work_time_std") > 0)
        .dropna(subset=["contractor_id", "created_date"])
        .groupBy(*_CONTRACTOR_KEYS, month_start(col("created_date")).alias("month"))
        .agg(count("*").alias("n_jobs"), F.sum(z_score).alias("scores"))
        .filter(col("scores") / sqrt("n_jobs") > threshold)
        .withColumn("run", add_months("month", -row_number().over(contractor_window)))
        .groupBy(*_CONTRACTOR_KEYS, "run")
        .agg(
            F.min("month").alias("first_month"),
            count("*").cast("int").alias("n_months"),
            F.sum("n_jobs").alias("n_jobs"),
            stats.ratio_of_sums(col("scores"), col("n_jobs")).alias("mean_score"),
        )
        .drop("run")
    )


def segment_contractors(
    spark: SparkSession, data_dir: str, *, min_jobs: int = 5, n_segments: int = 3
) -> DataFrame:
    """Cluster each cohort's contractors by speed and variability. Segment 1 is the fastest."""
    if min_jobs < 2:
        raise ValueError("Steadiness needs at least two jobs per contractor.")
    ratio = col("work_time") / col("work_time_mean")
    features = ["mean_ratio", "std_ratio"]
    contractors = materialize(
        read_cleaned_jobs(spark, data_dir, carry=["contractor_id"])
        .filter((col("work_time_mean") > 0) & col("contractor_id").isNotNull())
        .groupBy(*_CONTRACTOR_KEYS)
        .agg(
            count("*").alias("n_jobs"),
            stats.mean(ratio).alias("mean_ratio"),
            stats.sample_std(ratio).alias("std_ratio"),
        )
        .filter(col("n_jobs") >= min_jobs)
    )
    segmented = map_concurrently(
        spark,
        lambda c: with_segments(c.select(contractors), features, n_segments),
        COHORTS,
    )
    centroid_cols = {"centre_mean": col("centre")[0], "centre_std": col("centre")[1]}
    return union_all(segmented).withColumns(centroid_cols).drop("centre")


def contractor_site_effects(
    spark: SparkSession, data_dir: str, *, penalty: float = 5
) -> DataFrame:
    """Estimate contractor effects controlling for site. ``adjusted_hours`` is the expected time at an average site."""
    residual = col("work_time") - col("work_time_mean")
    cleaned = read_cleaned_jobs(spark, data_dir, carry=["contractor_id", "site_id"])
    jobs = materialize(
        cleaned.select(
            *_CONTRACTOR_KEYS, "site_id", "work_time", "work_time_mean"
        ).dropna()
    )
    effects = crossed_effects(
        jobs, "equipment_name", "contractor_id", "site_id", residual, penalty
    )
    baselines = materialize_lookup(
        jobs.groupBy("equipment_name").agg(avg("work_time").alias("base"))
    )
    return (
        jobs.groupBy(*_CONTRACTOR_KEYS)
        .agg(
            count("*").alias("n_jobs"),
            count_distinct("site_id").alias("n_sites"),
            avg(residual).alias("mean_excess"),
        )
        .join(effects, list(_CONTRACTOR_KEYS))
        .join(baselines, "equipment_name")
        .select(
            *_CONTRACTOR_KEYS,
            "n_jobs",
            "n_sites",
            (col("base") + col("mean_excess")).alias("raw_hours"),
            (col("base") + col("effect")).alias("adjusted_hours"),
        )
    )


def _hours_index() -> Column:
    return stats.ratio_of_sums(col("work_time"), col("work_time_mean")).alias(
        "hours_index"
    )
