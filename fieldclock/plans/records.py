"""Snapshot job records, merge the change feed, and profile field availability at creation time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from fieldclock.cohorts import COHORTS
from fieldclock.operators import changes
from fieldclock.operators.frames import union_all
from fieldclock.plans.cleaning import clean_recorded_time
from fieldclock.session import run_concurrently
from fieldclock.sources import schemas
from fieldclock.sources.keyed_table import KeyedTable
from fieldclock.sources.tables import (
    read_output,
    read_raw_table,
    read_table,
    write_table,
)
from fieldclock.sources.workspace import new_folder

CANDIDATE_PREDICTORS = (
    "equipment_name",
    "business_equipment_id",
    "work_time",
    "volume",
    "quantity",
    "amount",
    "business_region_id",
    "well_site",
)


def snapshot_and_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Snapshot the raw jobs and both cleaned cohorts, then reload them and label each job with its cohort."""
    output_dir = output_dir or new_folder(spark, "snapshots")
    run_concurrently(
        spark,
        lambda: write_table(
            read_raw_table(spark, data_dir, "jobs"), output_dir, "jobs"
        ),
        lambda: clean_recorded_time(spark, data_dir, output_dir),
    )
    cleaned_jobs = union_all(
        read_output(spark, output_dir, cohort.name).select(
            "job_id",
            lit(cohort.name).alias("cohort_snapshot"),
            "total_time",
            "work_time_mean",
        )
        for cohort in COHORTS
    )
    return read_output(spark, output_dir, "jobs").join(cleaned_jobs, "job_id", "left")


def merge_job_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the stored job table and return its current rows.

    The first run performs the initial load; every run upserts only changed records. Deletes are kept as
    tombstones so that a late-arriving older update cannot restore a deleted job.
    """
    output_dir = output_dir or new_folder(spark, "job-table")
    table = KeyedTable(
        spark, f"{output_dir}/current_jobs", schemas.JOB_UPDATES.toDDL(), ["job_id"]
    )
    table.replace(0, read_raw_table(spark, data_dir, "jobs"))
    updates = changes.get_latest_updates(read_raw_table(spark, data_dir, "job_updates"))
    table.upsert(
        table.next_version(), changes.filter_newer_updates(updates, table.read())
    )
    current_jobs = table.read().filter(~changes.is_deletion())
    return current_jobs.select(
        *schemas.JOBS.names, col("update_id").alias("last_update_id")
    )


def fields_known_at_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare job fields at creation and completion to identify those usable as model features.

    A field that is mostly populated after creation would cause target leakage.
    """
    record = struct(*CANDIDATE_PREDICTORS)
    jobs = (
        read_table(spark, data_dir, "job_updates")
        .filter(changes.is_creation() | changes.is_completion())
        .groupBy("job_id")
        .agg(
            changes.earliest_value(record, changes.is_creation()).alias("created"),
            changes.latest_value(record, changes.is_completion()).alias("completed"),
        )
        .dropna()
    )

    def compare_field(name: str) -> Column:
        before = col("created")[name]
        after = col("completed")[name]
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("n_jobs"),
            count(before).alias("n_at_creation"),
            count(after).alias("n_at_completion"),
            count_if(before.isNull() & after.isNotNull()).alias("n_filled_later"),
            count_if(before != after).alias("n_changed"),
            try_divide(count_if(before == after), count(after)).alias("known_share"),
        )

    return jobs.agg(
        array(*map(compare_field, CANDIDATE_PREDICTORS)).alias("fields")
    ).select(inline("fields"))
