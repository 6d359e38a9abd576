"""Helpers for the job change data capture (CDC) feed, which may contain late-arriving or duplicate updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct, when

from fieldclock import domain
from fieldclock.operators.cleaning import is_complete
from fieldclock.operators.frames import latest_per_key

# Sort key that defines the order in which updates are applied.
UPDATE_ORDER = ("updated_at", "update_id")


def is_creation() -> Column:
    return col("change_type") == domain.CREATE


def is_completion() -> Column:
    return (col("change_type") == domain.EDIT) & is_complete()


def is_deletion() -> Column:
    return col("change_type").eqNullSafe(domain.DELETE)


def earliest_value(value: Column, condition: Column) -> Column:
    """Return an aggregate expression for ``value`` in the earliest update matching ``condition``."""
    return min_by(value, when(condition, struct(*UPDATE_ORDER)))


def latest_value(value: Column, condition: Column) -> Column:
    """Return an aggregate expression for ``value`` in the latest update matching ``condition``."""
    return max_by(value, when(condition, struct(*UPDATE_ORDER)))


def get_latest_updates(updates: DataFrame) -> DataFrame:
    return latest_per_key(updates, ["job_id"], UPDATE_ORDER)


def filter_newer_updates(updates: DataFrame, stored_jobs: DataFrame) -> DataFrame:
    """Filter ``updates`` (one per job) to those newer than the last update applied to the stored record, if any."""
    applied = stored_jobs.dropna(subset=["update_id"]).select(
        "job_id", struct(*UPDATE_ORDER).alias("_applied")
    )
    is_newer = col("_applied").isNull() | (struct(*UPDATE_ORDER) > col("_applied"))
    return (
        updates.join(applied, "job_id", "left").filter(is_newer).select(updates.columns)
    )
