"""Job and site lookups. The tables are re-read for each batch, since jobs are added while a stream runs."""

from pyspark.sql import DataFrame

from fieldclock.operators.frames import key_range_filter
from fieldclock.operators.geofence import build_job_geofences, match_pings_to_geofences
from fieldclock.sources.tables import read_table


def lookup_batch_jobs(batch: DataFrame, data_dir: str) -> DataFrame:
    """Return the current records of the jobs referenced in ``batch``."""
    jobs = read_table(batch.sparkSession, data_dir, "jobs").filter(
        key_range_filter(batch, "job_id")
    )
    return jobs.join(batch.select("job_id").distinct(), "job_id", "left_semi")


def pings_on_site(pings: DataFrame, data_dir: str) -> DataFrame:
    """Return the pings that fall inside their job's geofence."""
    geofences = build_job_geofences(
        lookup_batch_jobs(pings, data_dir),
        read_table(pings.sparkSession, data_dir, "well_sites"),
    )
    return match_pings_to_geofences(pings, geofences).filter("is_inside")
