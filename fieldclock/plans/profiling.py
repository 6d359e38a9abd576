"""Profile the raw job table: column statistics, key integrity and category frequencies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    nvl2,
    try_divide,
    when,
)

from fieldclock.domain import OTHER_REGION
from fieldclock.operators.cleaning import is_complete
from fieldclock.operators.frames import union_all
from fieldclock.operators.profiling import (
    profile_columns,
    rank_categories,
    require_unique_key,
)
from fieldclock.sources.tables import create_local_dataframe, read_table
from fieldclock.sources.workspace import materialize

CATEGORY_COLUMNS = (
    "equipment_name",
    "business_equipment_id",
    "status",
    "quantity",
    "business_region_id",
)


def profile_job_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls, zeros, empty strings and distinct values in every job column."""
    return profile_columns(read_table(spark, data_dir, "jobs"))


def check_job_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List jobs with a duplicate ticket number, unknown site or contractor, region mismatch or missing time log.

    All downstream processing relies on ``job_id``, so a null or duplicate ID raises ``ValueError`` instead.
    """
    checked_columns = [
        "job_id",
        "job_no",
        "status",
        "site_id",
        "contractor_id",
        "business_region_id",
    ]
    jobs = materialize(read_table(spark, data_dir, "jobs").select(checked_columns))
    require_unique_key(jobs, "job_id")

    def select_violations(df: DataFrame, violation: Column) -> DataFrame:
        return df.select("job_id", violation.alias("problem"), "job_no").dropna(
            subset=["problem"]
        )

    def find_unmatched(
        df: DataFrame, reference_df: DataFrame, join_key: str
    ) -> DataFrame:
        return df.dropna(subset=[join_key]).join(reference_df, join_key, "left_anti")

    duplicate_job_nos = materialize(
        jobs.groupBy("job_no").count().filter(col("count") > 1)
    )
    contractors = read_table(spark, data_dir, "contractors")
    logged_jobs = read_table(spark, data_dir, "time_log").select("job_id").distinct()
    sites = read_table(spark, data_dir, "well_sites").select(
        "site_id",
        col("business_region_id").alias("site_region"),
        lit(True).alias("site_found"),
    )
    site_violation = when(col("site_found").isNull(), "unknown_site").when(
        col("site_region") != col("business_region_id"), "region_differs"
    )
    return union_all(
        [
            select_violations(
                jobs.join(duplicate_job_nos, "job_no", "left_semi"),
                lit("repeated_job_no"),
            ),
            select_violations(
                jobs.dropna(subset=["site_id"]).join(sites, "site_id", "left"),
                site_violation,
            ),
            select_violations(
                find_unmatched(jobs, contractors, "contractor_id"),
                lit("unknown_contractor"),
            ),
            select_violations(
                find_unmatched(jobs.filter(is_complete()), logged_jobs, "job_id"),
                lit("no_log"),
            ),
        ]
    )


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the values of job type, equipment, status, unit and region by job count."""
    ranked = rank_categories(read_table(spark, data_dir, "jobs"), CATEGORY_COLUMNS)
    return ranked.withColumnsRenamed({"n_rows": "n_jobs", "share": "job_share"})


def bucket_top_regions(
    spark: SparkSession, data_dir: str, *, n_regions: int = 5
) -> DataFrame:
    """Label each job with its region if that is among the ``n_regions`` most frequent, or ``OTHER`` otherwise."""
    jobs = read_table(spark, data_dir, "jobs").select("job_id", "business_region_id")
    counts = jobs.dropna().groupBy("business_region_id").count()
    top_regions = counts.orderBy(desc("count"), "business_region_id").take(n_regions)
    n_total = jobs.count()
    region_lookup = create_local_dataframe(
        spark,
        [
            (region, rank, n_jobs)
            for rank, (region, n_jobs) in enumerate(top_regions, start=1)
        ],
        "business_region_id string, region_rank int, n_jobs long",
    )
    bucket_size = coalesce(
        "n_jobs", lit(n_total - sum(n_jobs for _, n_jobs in top_regions))
    )
    return jobs.join(broadcast(region_lookup), "business_region_id", "left").select(
        "job_id",
        "business_region_id",
        nvl2("region_rank", "business_region_id", lit(OTHER_REGION)).alias("region"),
        "region_rank",
        try_divide(bucket_size, lit(n_total)).alias("bucket_share"),
    )
