"""Clean job records and report on the rows that are filtered out."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, least, lit

from fieldclock.cohorts import for_each_cohort, load_cohorts, write_cohort
from fieldclock.domain import EQUIPMENT_GROUP, MAIN_JOB_TYPES, TRIM_WIDTH
from fieldclock.operators import cleaning, trimming
from fieldclock.operators.cleaning import RECORDED_TIME_COLUMNS, has_recorded_hours
from fieldclock.operators.durations import filter_work_intervals
from fieldclock.operators.frames import fill_missing_labels
from fieldclock.sources.tables import read_table, write_table
from fieldclock.sources.workspace import materialize_lookup, new_folder


def clean_recorded_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the slickline and water training tables from the raw jobs and time log.

    Keeps completed jobs with no missing fields whose recorded hours are not outliers for their equipment.
    The ``slickline`` and ``water`` output tables also include the cohort's indicator columns.
    """
    output_dir = output_dir or new_folder(spark, "cleaned")
    return for_each_cohort(
        load_cohorts(spark, data_dir, all_columns=True),
        lambda cohort, data: write_cohort(cohort, data, output_dir).select(
            *RECORDED_TIME_COLUMNS
        ),
    )


def clean_chosen_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    job_types: Sequence[str] = MAIN_JOB_TYPES,
    keep: Sequence[str] = RECORDED_TIME_COLUMNS,
    required: Sequence[str] | None = None,
) -> DataFrame:
    """Clean ``job_types`` as one pooled cohort and write the ``keep`` columns to the ``cohort`` table.

    Outliers in hours are trimmed per equipment across job types. Rows with a null in any ``required`` column
    are dropped. By default, all ``keep`` columns are required.
    """
    jobs = read_table(spark, data_dir, "jobs", has_recorded_hours())
    time_log = read_table(spark, data_dir, "time_log")
    cohort_df = cleaning.build_pooled_cohort(jobs, time_log, job_types, keep, required)
    return write_table(cohort_df, output_dir or new_folder(spark, "cleaned"), "cohort")


def clean_contracted_work(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean slickline, water and swabbing jobs as one cohort, requiring a non-null region, contractor and month."""
    source_cols = [
        "job_id",
        *EQUIPMENT_GROUP,
        "contractor_id",
        "amount",
        "work_time",
        "business_region_id",
    ]
    return clean_chosen_cohort(
        spark,
        data_dir,
        output_dir,
        job_types=[*MAIN_JOB_TYPES, "Swabbing"],
        keep=[
            *source_cols,
            "total_time",
            "job_month",
            "work_time_std",
            "work_time_mean",
            "region",
        ],
        required=["business_region_id", "contractor_id", "job_month"],
    )


def clean_logged_time(
    spark: SparkSession,
    data_dir: str,
    *,
    both_ways: bool = False,
    keep_days: bool = False,
) -> DataFrame:
    """Select jobs whose logged minutes are not outliers and are consistent with their recorded hours.

    ``both_ways`` also drops jobs with excess logged time. ``keep_days`` includes whole days in the logged minutes.
    """
    jobs = read_table(spark, data_dir, "jobs")
    time_log = read_table(spark, data_dir, "time_log")
    return cleaning.build_logged_time_dataset(
        jobs, time_log, both_ways=both_ways, keep_days=keep_days
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cohort's jobs remaining after each cleaning step, and those failing the main post-trim checks."""
    jobs = read_table(spark, data_dir, "jobs").filter(
        col("equipment_name").isin(*MAIN_JOB_TYPES)
    )
    is_complete_nonzero = cleaning.is_complete() & ~col("work_time").eqNullSafe(0)
    pre_trim_counts = jobs.groupBy("equipment_name").agg(
        count("*").alias("n_raw"),
        count_if(cleaning.is_complete()).alias("n_complete"),
        count_if(is_complete_nonzero).alias("n_nonzero"),
    )

    logged_job_ids = (
        filter_work_intervals(read_table(spark, data_dir, "time_log"))
        .select("job_id")
        .distinct()
    )
    not_null_checks = [
        col(name).isNotNull() for name in RECORDED_TIME_COLUMNS if name != "total_time"
    ]
    post_trim_counts = (
        cleaning.trim_recorded_hours(jobs)
        .join(logged_job_ids.withColumn("has_work", lit(True)), "job_id", "left")
        .groupBy("equipment_name")
        .agg(
            count("*").alias("n_trimmed"),
            count_if(col("has_work").isNull()).alias("n_no_work_log"),
            count_if(col("well_site_loc2").isNull()).alias("n_bad_site"),
            count_if(col("has_work") & least(*not_null_checks)).alias("n_final"),
        )
    )
    funnel = pre_trim_counts.join(post_trim_counts, "equipment_name", "left")
    return fill_missing_labels(
        funnel, "equipment_name", MAIN_JOB_TYPES, funnel.columns[1:]
    )


def trimmed_equipment_stats(
    spark: SparkSession, data_dir: str, *, width: float = TRIM_WIDTH
) -> DataFrame:
    """Compute the mean and standard deviation of hours per job type and equipment, before and after one trim."""
    jobs = read_table(spark, data_dir, "jobs", has_recorded_hours())
    return (
        trimming.trimmed_stats(jobs, EQUIPMENT_GROUP, "work_time", width)
        .withColumnsRenamed({"n": "n_jobs", "mean": "mean_hours", "std": "std_hours"})
        .drop("low", "high")
    )


def outlier_jobs(spark: SparkSession, data_dir: str, *, width: float = 2) -> DataFrame:
    """List jobs more than ``width`` standard deviations from their group mean, for manual review.

    ``beyond_three`` flags the outliers that cleaning removes.
    """
    jobs = read_table(spark, data_dir, "jobs", has_recorded_hours())
    equipment_stats = trimming.group_stats(jobs, EQUIPMENT_GROUP, "work_time").filter(
        col("std") > 0
    )
    hours = col("work_time")
    mean = col("mean")
    std = col("std")
    return (
        jobs.join(materialize_lookup(equipment_stats), list(EQUIPMENT_GROUP))
        .filter(~trimming.within_deviations(hours, mean, std, width))
        .select(
            "job_id",
            *EQUIPMENT_GROUP,
            hours,
            mean.alias("group_mean"),
            std.alias("group_std"),
            ((hours - mean) / std).alias("z_score"),
            (~trimming.within_deviations(hours, mean, std, TRIM_WIDTH)).alias(
                "beyond_three"
            ),
        )
    )


def repeated_outlier_trim(
    spark: SparkSession, data_dir: str, *, width: float = TRIM_WIDTH
) -> DataFrame:
    """Trim each group until convergence, since an extreme outlier widens the bounds and can mask smaller ones."""
    jobs = read_table(spark, data_dir, "jobs", has_recorded_hours())
    return trimming.trim_until_stable(jobs, EQUIPMENT_GROUP, "work_time", width).select(
        *EQUIPMENT_GROUP,
        "n_before",
        col("n_trims").alias("n_rounds"),
        col("n").alias("n_jobs"),
        col("mean").alias("mean_hours"),
        col("std").alias("std_hours"),
        col("low").alias("min_hours"),
        col("high").alias("max_hours"),
    )
