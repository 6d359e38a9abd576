"""Sessionize streaming GPS pings into site visits."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fieldclock.functions.times import timestamp_literal
from fieldclock.operators.intervals import merge_sessions
from fieldclock.sources.keyed_table import KeyedTable
from fieldclock.sources.tables import stream_table
from fieldclock.sources.workspace import materialize, new_folder
from fieldclock.streaming.lookups import pings_on_site
from fieldclock.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_VISITOR_KEYS = ["job_id", "worker_id"]
_VISIT_COLUMNS = {
    "start_time": "entered_at",
    "end_time": "last_seen_at",
    "n_points": "n_pings",
}


def stream_geofence_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    gap_minutes: float = 15,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each worker's sessions inside a job's geofence in ``visits``. A gap of ``gap_minutes`` ends a visit.

    New pings are merged with nearby stored visits, so a late ping can extend a visit or merge two visits.
    """
    output_dir = output_dir or new_folder(spark, "visits")
    ping_key = [*_VISITOR_KEYS, "ping_time"]
    visit_key = [*_VISITOR_KEYS, "entered_at"]
    seen_pings = KeyedTable(
        spark,
        f"{output_dir}/counted_pings",
        "job_id long, worker_id long, ping_time timestamp_ntz",
        ping_key,
    )
    schema = "job_id long, worker_id long, entered_at timestamp_ntz, last_seen_at timestamp_ntz, n_pings long"
    visits = KeyedTable(spark, f"{output_dir}/visits", schema, visit_key)

    def process_batch(pings: DataFrame, version: int) -> None:
        on_site = materialize(
            pings_on_site(pings, data_dir).select(ping_key).distinct()
        )
        # Filter both lookups to the batch's time range so that the Parquet reader can skip older files.
        min_ts, max_ts = map(
            timestamp_literal,
            on_site.agg(F.min("ping_time"), F.max("ping_time")).first(),
        )
        gap = timedelta(minutes=gap_minutes)
        duplicates = seen_pings.read(before=version, matching=on_site).filter(
            col("ping_time").between(min_ts, max_ts)
        )
        new_pings = materialize(on_site.join(duplicates, ping_key, "left_anti"))
        nearby_visits = visits.read(
            before=version, matching=new_pings.select(_VISITOR_KEYS).distinct()
        ).filter(
            (col("last_seen_at") > min_ts - gap) & (col("entered_at") < max_ts + gap)
        )
        nearby_visits = materialize(nearby_visits)

        intervals = nearby_visits.union(
            new_pings.select(*_VISITOR_KEYS, "ping_time", "ping_time", lit(1))
        )
        merged = merge_sessions(
            intervals.toDF(*_VISITOR_KEYS, *_VISIT_COLUMNS), _VISITOR_KEYS, gap_minutes
        )
        merged = materialize(merged.withColumnsRenamed(_VISIT_COLUMNS))
        visits.upsert(
            version, merged, removed=nearby_visits.join(merged, visit_key, "left_anti")
        )
        seen_pings.upsert(version, new_pings)

    pings = stream_table(spark, data_dir, "gps_pings", pace.files_per_batch).dropna(
        subset=["worker_id"]
    )
    run_stream(pings, process_batch, output_dir, pace)
    return visits.read()
