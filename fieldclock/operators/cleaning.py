"""Clean raw jobs into training datasets.

Step order matters: rows with nulls are dropped last, so they still contribute to each group's mean and
standard deviation and to the list of category levels.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, month

from fieldclock import domain
from fieldclock.domain import EQUIPMENT_GROUP, TRIM_WIDTH
from fieldclock.functions.text import bucket_rare, parse_location
from fieldclock.operators.durations import with_delta, work_minutes
from fieldclock.operators.trimming import trim_outliers, trimmed_stats
from fieldclock.sources.workspace import materialize_lookup, materialize

_SHARED_COLUMNS = (
    "job_id",
    "business_equipment_id",
    "volume",
    "equipment_name",
    "quantity",
    "amount",
    "work_time",
    "business_region_id",
    "well_site_loc1",
    "well_site_loc2",
    "total_time",
    "job_month",
)
RECORDED_TIME_COLUMNS = (*_SHARED_COLUMNS, "work_time_std", "work_time_mean", "region")
LOGGED_TIME_COLUMNS = (*_SHARED_COLUMNS, "total_time_std", "total_time_mean")


def is_complete() -> Column:
    return col("status") == domain.COMPLETE


def is_unfinished() -> Column:
    return col("status").isin(domain.OPEN, domain.IN_PROGRESS)


def has_recorded_hours() -> Column:
    """Return whether the job is complete with non-zero hours. Many tickets are closed with 0 hours."""
    return is_complete() & (col("work_time") != 0)


def with_derived_fields(jobs: DataFrame) -> DataFrame:
    """Add the area and block parsed from ``well_site``, the creation month and the bucketed region."""
    area, block = parse_location(col("well_site"))
    return jobs.withColumns(
        {
            "well_site_loc1": area,
            "well_site_loc2": block,
            "job_month": month("created_date"),
            "region": bucket_rare(
                col("business_region_id"), domain.MAIN_REGIONS, domain.OTHER_REGION
            ),
        }
    )


def trim_recorded_hours(
    jobs: DataFrame,
    job_types: Sequence[str] | None = None,
    trim_width: float = TRIM_WIDTH,
) -> DataFrame:
    """Filter to jobs with recorded hours, remove outliers per job type and equipment, and add the derived fields.

    All job types are included if ``job_types`` is None.
    """
    if job_types is not None:
        jobs = jobs.filter(col("equipment_name").isin(*job_types))
    trimmed = trim_outliers(
        jobs.filter(has_recorded_hours()), EQUIPMENT_GROUP, "work_time", trim_width
    )
    return with_derived_fields(trimmed)


def join_time_log_and_drop_nulls(
    trimmed: DataFrame, time_log: DataFrame | None, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Join logged minutes onto trimmed jobs and drop rows with nulls, except in ``extra_cols``.

    If ``time_log`` is None, ``total_time`` is null and is excluded from the null check.
    """
    valid_jobs = trimmed.dropna(
        subset=[name for name in RECORDED_TIME_COLUMNS if name != "total_time"]
    )
    if time_log is None:
        return valid_jobs.withColumn("total_time", lit(None).cast("long")).select(
            *RECORDED_TIME_COLUMNS, *extra_cols
        )
    return valid_jobs.join(work_minutes(time_log), "job_id").select(
        *RECORDED_TIME_COLUMNS, *extra_cols
    )


def build_pooled_cohort(
    jobs: DataFrame,
    time_log: DataFrame,
    job_types: Sequence[str],
    output_cols: Sequence[str],
    required_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Pool the jobs of ``job_types``, remove outliers per equipment and select ``output_cols``.

    Rows with nulls in ``required_cols`` (default: ``output_cols``) are dropped last. Both lists accept job columns, the
    derived fields, ``total_time``, ``work_time_mean`` and ``work_time_std``.
    """
    required_cols = output_cols if required_cols is None else required_cols
    available_cols = [
        *with_derived_fields(jobs).columns,
        "total_time",
        "work_time_mean",
        "work_time_std",
    ]
    if unknown_cols := sorted(
        {*output_cols, *required_cols}.difference(available_cols)
    ):
        raise ValueError(
            f"Unknown columns: {', '.join(unknown_cols)}. Choose from {', '.join(available_cols)}."
        )
    eligible_jobs = jobs.filter(
        has_recorded_hours() & col("equipment_name").isin(*job_types)
    )
    trimmed = with_derived_fields(
        trim_outliers(eligible_jobs, ["business_equipment_id"], "work_time")
    )
    return (
        trimmed.join(work_minutes(time_log), "job_id", "left")
        .dropna(subset=list(required_cols))
        .select(*output_cols)
    )


def build_recorded_time_dataset(
    jobs: DataFrame,
    time_log: DataFrame,
    job_types: Sequence[str] = domain.MAIN_JOB_TYPES,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Build the cleaned dataset for modelling recorded hours."""
    return join_time_log_and_drop_nulls(
        trim_recorded_hours(jobs, job_types), time_log, extra_cols
    )


def build_logged_time_dataset(
    jobs: DataFrame,
    time_log: DataFrame,
    equipment_ids: Sequence[int] = domain.LOGGED_TIME_EQUIPMENT,
    tolerance: float = domain.TOLERANCE_HOURS,
    both_ways: bool = False,
    keep_days: bool = False,
) -> DataFrame:
    """Build the cleaned dataset for modelling logged minutes.

    Logged-time outliers are removed first. A job is then dropped if its logged time is below its recorded hours by
    ``tolerance`` or more, which suggests a missing interval. With ``both_ways``, the tolerance also applies to logs
    that exceed the recorded hours. With ``keep_days``, ``total_time`` includes whole days.
    """
    eligible_jobs = jobs.filter(
        is_complete()
        & ~col("work_time").eqNullSafe(0)
        & col("business_equipment_id").isin(*equipment_ids)
    )
    minutes = work_minutes(time_log).withColumn(
        "total_time", col("full_minutes" if keep_days else "total_time")
    )
    jobs_with_minutes = (
        with_derived_fields(eligible_jobs)
        .join(minutes, "job_id")
        .select(*_SHARED_COLUMNS)
    )
    trimmed = trim_outliers(
        materialize(jobs_with_minutes), ["business_equipment_id"], "total_time"
    )
    delta = F.abs("delta") if both_ways else col("delta")
    return with_delta(trimmed.select(*LOGGED_TIME_COLUMNS).dropna()).filter(
        delta < tolerance
    )


def expected_hours(jobs: DataFrame) -> DataFrame:
    """Build a lookup table of ``expected_hours`` (the trimmed mean) by job type and equipment."""
    group_stats = trimmed_stats(
        jobs.filter(has_recorded_hours()), EQUIPMENT_GROUP, "work_time"
    )
    return materialize_lookup(
        group_stats.select(*EQUIPMENT_GROUP, col("mean").alias("expected_hours"))
    )


def with_expected_hours(jobs: DataFrame, hours_lookup: DataFrame) -> DataFrame:
    """Join :func:`expected_hours` onto jobs and keep those with a positive value, since only they can overrun."""
    return jobs.join(hours_lookup, list(EQUIPMENT_GROUP)).filter(
        col("expected_hours") > 0
    )
