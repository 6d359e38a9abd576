"""Exploratory analysis of job durations and the factors associated with them."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    lit,
    min_by,
    regr_intercept,
    regr_sxx,
    row_number,
    struct,
    try_divide,
    var_pop,
    when,
)

from fieldclock.cohorts import (
    LOGGED_TIME_FEATURES,
    SLICKLINE,
    WATER,
    load_cohort,
    read_cleaned_jobs,
)
from fieldclock.domain import EQUIPMENT_GROUP
from fieldclock.functions import stats
from fieldclock.operators.cleaning import (
    RECORDED_TIME_COLUMNS,
    has_recorded_hours,
    with_derived_fields,
)
from fieldclock.operators.correlation import correlate_all, correlate_pairwise
from fieldclock.operators.durations import work_minutes
from fieldclock.operators.encoding import Encoding
from fieldclock.operators.frames import union_all
from fieldclock.operators.ordering import exact_median, quantile_bins
from fieldclock.operators.profiling import (
    N_HISTOGRAM_BINS,
    unpivot_categories,
    histogram,
)
from fieldclock.plans.cleaning import clean_logged_time
from fieldclock.session import run_concurrently
from fieldclock.sources.tables import read_table
from fieldclock.sources.workspace import materialize

DURATION_FACTORS = (
    "business_equipment_id",
    "region",
    "job_month",
    "well_site_loc1",
    "site_id",
    "contractor_id",
    "worker_id",
)


def duration_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of hours by job type and equipment, with job type subtotals."""
    is_subtotal = (grouping("business_equipment_id") == 1).alias("is_subtotal")
    return (
        read_cleaned_jobs(spark, data_dir)
        .groupingSets([list(EQUIPMENT_GROUP), ["equipment_name"]], *EQUIPMENT_GROUP)
        .agg(is_subtotal, count("*").alias("n_jobs"), *_mean_and_std_hours())
    )


def work_time_histogram(
    spark: SparkSession, data_dir: str, *, n_bins: int = N_HISTOGRAM_BINS
) -> DataFrame:
    """Compute a histogram of hours for each cleaned cohort."""
    bins = histogram(
        read_cleaned_jobs(spark, data_dir), ["equipment_name"], "work_time", n_bins
    )
    return bins.withColumnRenamed("n_rows", "n_jobs")


def equipment_histograms(
    spark: SparkSession, data_dir: str, *, n_bins: int = N_HISTOGRAM_BINS
) -> DataFrame:
    """Compute a histogram of hours for each equipment type, before outliers are trimmed."""
    jobs = read_table(spark, data_dir, "jobs", has_recorded_hours())
    return histogram(
        jobs, ["business_equipment_id"], "work_time", n_bins
    ).withColumnRenamed("n_rows", "n_jobs")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of all numeric and one-hot columns of the cleaned slickline jobs."""
    data = load_cohort(spark, data_dir, SLICKLINE, all_columns=True)
    return correlate_all(data.rows.select(*RECORDED_TIME_COLUMNS), data.encoding.levels)


def rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the variables of the slickline and logged-time datasets by signed correlation with hours."""

    def correlate_logged_time() -> DataFrame:
        logged_jobs = clean_logged_time(spark, data_dir)
        return correlate_all(
            logged_jobs, Encoding.learn(logged_jobs, LOGGED_TIME_FEATURES).levels
        )

    matrices = run_concurrently(
        spark, lambda: correlation_matrix(spark, data_dir), correlate_logged_time
    )
    target_correlations = union_all(
        matrix.filter(col("column_b") == "work_time").select(
            lit(name).alias("data_set"),
            col("column_a").alias("column_name"),
            "correlation",
        )
        for name, matrix in zip(["slickline", "logged"], matrices, strict=True)
    )
    rank_window = Window.partitionBy("data_set").orderBy(
        F.round("correlation", 9).desc_nulls_last(), "column_name"
    )
    return target_correlations.withColumn("rank_no", row_number().over(rank_window))


def raw_job_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate hours, logged minutes, volume and amount for every job type, before any cleaning.

    Uses pairwise deletion over the jobs with recorded hours, so a null in one column does not affect
    the pairs that exclude that column.
    """
    jobs = read_table(spark, data_dir, "jobs", has_recorded_hours())
    with_minutes = jobs.join(
        work_minutes(read_table(spark, data_dir, "time_log")), "job_id", "left"
    )
    pairs = correlate_pairwise(
        with_minutes,
        ["equipment_name"],
        ["amount", "full_minutes", "volume", "work_time"],
    )
    return pairs.withColumnRenamed("n_rows", "n_jobs")


def site_location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean hours, the most frequent business region and its share of jobs per site label location."""
    location_keys = ["well_site_loc1", "well_site_loc2"]
    region = col("business_region_id")
    n_jobs = col("n_jobs")
    most_frequent_first = when(region.isNotNull(), struct(-n_jobs, region))
    return (
        with_derived_fields(read_table(spark, data_dir, "jobs", has_recorded_hours()))
        .dropna(subset=location_keys)
        .groupBy(*location_keys, region)
        .agg(count("*").alias("n_jobs"), F.sum("work_time").alias("hours"))
        .groupBy(*location_keys)
        .agg(
            F.sum(n_jobs).alias("n_jobs"),
            stats.ratio_of_sums(col("hours"), n_jobs).alias("mean_hours"),
            count(region).alias("n_regions"),
            min_by(region, most_frequent_first).alias("main_region"),
            (min_by(n_jobs, most_frequent_first) / F.sum(n_jobs)).alias("main_share"),
        )
    )


def seasonal_work_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hours by region and month. A ``season_index`` above 1 means longer than the equipment average."""
    keys = ["equipment_name", "region", "job_month"]
    jobs = materialize(
        read_cleaned_jobs(spark, data_dir).select(*keys, "work_time", "work_time_mean")
    )
    summary = jobs.groupBy(*keys).agg(
        count("*").alias("n_jobs"),
        *_mean_and_std_hours(),
        _hours_index().alias("season_index"),
    )
    return summary.join(exact_median(jobs, keys, "work_time"), keys).select(
        *keys,
        "n_jobs",
        "mean_hours",
        "std_hours",
        col("median").alias("median_hours"),
        "season_index",
    )


def amount_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize slickline hours by exact decile of the amount charged, their strongest predictor."""
    cleaned = read_cleaned_jobs(spark, data_dir, [SLICKLINE])
    jobs = materialize(
        cleaned.select("equipment_name", "amount", "work_time", "work_time_mean")
    )
    decile = lit(1)
    for decile_bin in sorted(
        quantile_bins(jobs, ["equipment_name"], "amount", 10).collect()
    ):
        decile = when(col("amount") >= decile_bin.low, decile_bin.bin_no).otherwise(
            decile
        )
    return jobs.groupBy(decile.alias("decile")).agg(
        count("*").alias("n_jobs"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        *_mean_and_std_hours(),
        _hours_index().alias("hours_index"),
    )


def water_volume_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress hours on volume in barrels for each water truck type, both overall and within contractors."""
    hours = col("work_time")
    volume = col("volume")
    equipment = "business_equipment_id"
    regressions = (
        read_cleaned_jobs(spark, data_dir, [WATER], carry=["contractor_id"])
        .dropna(subset=["contractor_id"])
        .groupingSets(
            [[equipment], [equipment, "contractor_id"]], equipment, "contractor_id"
        )
        .agg(
            count("*").alias("n_jobs"),
            stats.slope(hours, volume).alias("slope"),
            when(
                stats.has_multiple_values(volume), regr_intercept(hours, volume)
            ).alias("intercept"),
            (stats.correlation(hours, volume) ** 2).alias("r_squared"),
            when(stats.has_multiple_values(volume), regr_sxx(hours, volume)).alias(
                "spread"
            ),
        )
    )
    is_overall = col("contractor_id").isNull()
    # The within slope is the mean of the per-contractor slopes, weighted by the sum of squared volume deviations.
    weight = when(~is_overall, col("spread"))
    return regressions.groupBy(equipment).agg(
        *[
            F.max(when(is_overall, col(c))).alias(c)
            for c in ("n_jobs", "slope", "intercept", "r_squared")
        ],
        stats.ratio_of_sums(weight * col("slope"), weight).alias("within_slope"),
    )


def variance_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of variance in hours explained by each factor individually (eta squared).

    ``adjusted_share`` corrects for the variance that a factor with that many levels would explain by chance.
    """
    jobs = read_cleaned_jobs(
        spark, data_dir, carry=["site_id", "contractor_id", "worker_id"]
    )
    hours = col("work_time")
    keys = ["equipment_name", "driver_name"]
    sums_of_squares = (
        unpivot_categories(jobs, DURATION_FACTORS, keep=["equipment_name", "work_time"])
        .withColumnRenamed("column_name", "driver_name")
        .dropna(subset=["category"])
        .groupingSets([keys, [*keys, "category"]], *keys, "category")
        .agg(
            count("*").alias("n_jobs"),
            when(stats.has_multiple_values(hours), var_pop(hours) * count("*"))
            .otherwise(0.0)
            .alias("squares"),
        )
    )
    is_overall = col("category").isNull()
    unexplained = stats.ratio_of_sums(
        when(~is_overall, col("squares")), when(is_overall, col("squares"))
    )
    explained = col("explained_share")
    n_jobs = col("n_jobs")
    return (
        sums_of_squares.groupBy(*keys)
        .agg(
            F.max(n_jobs).alias("n_jobs"),
            count("category").alias("n_levels"),
            when(unexplained > 1, 0.0)
            .otherwise(1 - unexplained)
            .alias("explained_share"),
        )
        .withColumn(
            "adjusted_share",
            1 - (1 - explained) * try_divide(n_jobs - 1, n_jobs - col("n_levels")),
        )
    )


def _mean_and_std_hours() -> list[Column]:
    hours = col("work_time")
    return [
        stats.mean(hours).alias("mean_hours"),
        stats.sample_std(hours).alias("std_hours"),
    ]


def _hours_index() -> Column:
    """Return the ratio of total actual hours to the total expected from each job's equipment mean."""
    return stats.ratio_of_sums(col("work_time"), col("work_time_mean"))
