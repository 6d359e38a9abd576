"""Streaming alerts for jobs that significantly exceed their expected hours.

Each stream maintains an ``alerts`` table, which late rows may correct, and an append-only ``notifications``
table for managers, with at most one row per job.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, greatest, least, lit, when

from fieldclock import domain
from fieldclock.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    add_micros,
    micros_between,
    timestamp_literal,
)
from fieldclock.operators.cleaning import expected_hours, with_expected_hours
from fieldclock.operators.frames import salted_join
from fieldclock.sources.keyed_table import KeyedTable
from fieldclock.sources.tables import read_table, stream_table
from fieldclock.sources.workspace import materialize, new_folder
from fieldclock.streaming.lookups import lookup_batch_jobs, pings_on_site
from fieldclock.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_ALERT_SCHEMA = "job_id long, alert_level string, clock_start timestamp_ntz, alert_time timestamp_ntz, expected_hours double"
_ACTIVITY_SCHEMA = (
    "job_id long, clock_start timestamp_ntz, last_heard_at timestamp_ntz, last_open timestamp_ntz, "
    "last_other timestamp_ntz"
)
_ALERT_KEY = ["job_id", "alert_level"]
# Exceeds the valid date range, but is small enough that a deadline computed from mistyped hours can't overflow.
_MAX_ALLOWED_SECONDS = 1e12


def stream_overrun_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    yellow_factor: float = domain.YELLOW_FACTOR,
    red_factor: float = domain.RED_FACTOR,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Raise a yellow, then a red alert when GPS shows a worker still on site past the job's overrun thresholds.

    Elapsed time is measured from the job's first on-site ping. A late ping can move that start earlier, so
    on-site pings are kept as state. Alerts can only move earlier, so pings after a job's red alert are not stored.
    """
    if yellow_factor > red_factor:
        raise ValueError("yellow_factor must not exceed red_factor.")
    output_dir = output_dir or new_folder(spark, "overrun-alerts")
    expectations = expected_hours(read_table(spark, data_dir, "jobs"))
    schema = "job_id long, hour long, ping_time timestamp_ntz"
    ping_state = KeyedTable(
        spark, f"{output_dir}/pings_on_site", schema, ["job_id", "hour", "ping_time"]
    )
    alerts = KeyedTable(spark, f"{output_dir}/alerts", _ALERT_SCHEMA, _ALERT_KEY)
    notifications = KeyedTable(
        spark, f"{output_dir}/notifications", _ALERT_SCHEMA, ["job_id"]
    )

    def first_overrun_time(factor: float) -> Column:
        elapsed_seconds = micros_between(col("clock_start"), col("ping_time")) / SECOND
        return F.min(when(elapsed_seconds > _allowed_seconds(factor), col("ping_time")))

    def process_batch(pings: DataFrame, version: int) -> None:
        batch_pings = materialize(
            pings_on_site(pings, data_dir).select(*ping_state.keys).distinct()
        )
        all_pings = ping_state.read(
            before=version, matching=batch_pings.select("job_id").distinct()
        ).unionByName(batch_pings)
        jobs = with_expected_hours(
            lookup_batch_jobs(batch_pings, data_dir), expectations
        )
        job_starts = (
            all_pings.groupBy("job_id")
            .agg(F.min("ping_time").alias("clock_start"))
            .join(jobs, "job_id")
        )
        overrun_times = materialize(
            salted_join(all_pings, job_starts, "job_id", "hour")
            .groupBy("job_id", "clock_start", "expected_hours")
            .agg(
                first_overrun_time(yellow_factor).alias("yellow"),
                first_overrun_time(red_factor).alias("red"),
            )
        )
        raised = _unpivot_alert_levels(overrun_times).dropna(subset=["alert_time"])
        alerts.upsert(version, raised)
        _upsert_notifications(notifications, version, raised)
        can_affect_alerts = col("red").isNull() | (col("ping_time") <= col("red"))
        retained_pings = salted_join(
            batch_pings, overrun_times, "job_id", "hour"
        ).filter(can_affect_alerts)
        ping_state.upsert(version, retained_pings.select(*ping_state.keys))

    run_stream(
        stream_table(spark, data_dir, "gps_pings", pace.files_per_batch),
        process_batch,
        output_dir,
        pace,
    )
    return alerts.read()


def stream_silent_job_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    yellow_factor: float = domain.YELLOW_FACTOR,
    red_factor: float = domain.RED_FACTOR,
    silence_minutes: float = 15,
    release_days: float = 60,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Alert on a job whose work timer is still running past its thresholds while its phone sends no events.

    Such a job produces no row that could trigger an alert, so running jobs are checked against server time,
    defined as the latest ``received_at`` of any row. An alert is due once the job exceeds the threshold, measured
    from its first work interval, and has been silent for ``silence_minutes``, unless its ticket was closed by
    then. If late rows show that the timer had stopped, the alert is retracted.

    A job expires ``release_days`` after its ticket was closed: its state is evicted, its alerts are retained, and
    later rows for it are ignored. Batch cost therefore scales with open and recent jobs, not the full history.
    """
    output_dir = output_dir or new_folder(spark, "silent-alerts")
    expectations = expected_hours(read_table(spark, data_dir, "jobs"))
    schema = f"{_ALERT_SCHEMA}, last_heard_at timestamp_ntz"
    pending = KeyedTable(spark, f"{output_dir}/pending", schema, _ALERT_KEY)
    alerts = KeyedTable(spark, f"{output_dir}/alerts", schema, _ALERT_KEY)
    notifications = KeyedTable(spark, f"{output_dir}/notifications", schema, ["job_id"])
    activity_state = KeyedTable(
        spark, f"{output_dir}/watched", _ACTIVITY_SCHEMA, ["job_id"]
    )
    clock = KeyedTable(
        spark, f"{output_dir}/clock", "received_at timestamp_ntz", ["received_at"]
    )

    def due_at(factor: float) -> Column:
        overrun_at = add_micros(
            col("clock_start"), ceil(_allowed_seconds(factor)) * SECOND
        )
        return greatest(
            overrun_at, add_micros(col("last_heard_at"), silence_minutes * MINUTE)
        )

    def compute_deadlines(running: DataFrame) -> DataFrame:
        jobs = running.join(
            with_expected_hours(lookup_batch_jobs(running, data_dir), expectations),
            "job_id",
        )
        due_cols = due_at(yellow_factor).alias("yellow"), due_at(red_factor).alias(
            "red"
        )
        return _unpivot_alert_levels(
            jobs.select(
                "job_id", "clock_start", "expected_hours", "last_heard_at", *due_cols
            )
        )

    def is_expired_at(timestamp: Column) -> Column:
        return (
            micros_between(col("complete_date"), timestamp) > release_days * DAY
        ).eqNullSafe(True)

    def update_activity_state(
        events: DataFrame, version: int, prev_time: Column, now: Column
    ) -> DataFrame:
        """Merge ``events`` into ``activity_state``, evict expired jobs, and return the affected jobs' activity."""
        close_dates = materialize(
            lookup_batch_jobs(events, data_dir).select("job_id", "complete_date")
        )
        unexpired = events.join(close_dates, "job_id", "left").filter(
            ~is_expired_at(greatest("received_at", prev_time))
        )
        incoming = materialize(
            _aggregate_activity(_extract_activity(unexpired.dropna(subset=["job_id"])))
        )
        existing = activity_state.read(before=version)
        changed = materialize(
            _aggregate_activity(
                existing.join(incoming, "job_id", "left_semi").unionByName(incoming)
            )
        )
        all_jobs = lookup_batch_jobs(
            materialize(existing.select("job_id").union(incoming.select("job_id"))),
            data_dir,
        )
        expired_ids = all_jobs.filter(is_expired_at(now)).select("job_id")
        activity_state.upsert(
            version,
            changed.join(expired_ids, "job_id", "left_anti"),
            removed=expired_ids,
        )
        return changed

    def process_batch(events: DataFrame, version: int) -> None:
        prev_clock = clock.read(before=version)
        clock.replace(
            version,
            prev_clock.union(events.select("received_at")).agg(_latest("received_at")),
        )
        prev_time, now = (
            timestamp_literal(df.agg(_latest("received_at")).first()[0])
            for df in (prev_clock, clock.read())
        )
        changed = update_activity_state(events, version, prev_time, now)

        is_running = coalesce(
            col("last_open") > col("last_other"), col("last_open").isNotNull()
        )
        is_due = col("alert_time") <= now
        prev_pending = pending.read(before=version)
        rescheduled = materialize(compute_deadlines(changed.filter(is_running)))
        due = materialize(
            prev_pending.join(changed, "job_id", "left_anti")
            .unionByName(rescheduled)
            .filter(is_due)
        )
        stale_or_due = prev_pending.join(changed, "job_id", "left_semi").unionByName(
            due
        )
        pending.upsert(
            version,
            rescheduled.filter(~is_due),
            stale_or_due.join(rescheduled.filter(~is_due), _ALERT_KEY, "left_anti"),
        )

        still_open = col("complete_date").isNull() | (
            col("complete_date") > col("alert_time")
        )
        raised = materialize(
            due.join(lookup_batch_jobs(due, data_dir), "job_id")
            .filter(still_open)
            .select(due.columns)
        )
        stale_alerts = alerts.read(before=version, matching=changed.select("job_id"))
        alerts.upsert(
            version, raised, removed=stale_alerts.join(raised, _ALERT_KEY, "left_anti")
        )
        _upsert_notifications(notifications, version, raised)

    events = stream_table(
        spark, data_dir, "time_log", pace.files_per_batch
    ).unionByName(
        stream_table(spark, data_dir, "gps_pings", pace.files_per_batch),
        allowMissingColumns=True,
    )
    run_stream(
        events.drop("worker_id", "latitude", "longitude"),
        process_batch,
        output_dir,
        pace,
    )
    return alerts.read()


def _extract_activity(events: DataFrame) -> DataFrame:
    """Extract each event's work start, latest event time, and interval start, split into open work and other."""
    start = col("start_time")
    is_work = col("time_type").eqNullSafe(domain.WORK)
    is_open_work = is_work & col("end_time").isNull()
    return events.select(
        "job_id",
        when(is_work, start).alias("clock_start"),
        greatest("start_time", "end_time", "ping_time").alias("last_heard_at"),
        when(is_open_work, start).alias("last_open"),
        when(~is_open_work, start).alias("last_other"),
    )


def _aggregate_activity(activity: DataFrame) -> DataFrame:
    latest_cols = map(_latest, ("last_heard_at", "last_open", "last_other"))
    return activity.groupBy("job_id").agg(
        F.min("clock_start").alias("clock_start"), *latest_cols
    )


def _latest(column: str) -> Column:
    return F.max(column).alias(column)


def _allowed_seconds(factor: float) -> Column:
    return least(
        factor * col("expected_hours") * (HOUR / SECOND), lit(_MAX_ALLOWED_SECONDS)
    )


def _unpivot_alert_levels(jobs: DataFrame) -> DataFrame:
    levels = ["yellow", "red"]
    return jobs.unpivot(
        [name for name in jobs.columns if name not in levels],
        levels,
        "alert_level",
        "alert_time",
    )


def _upsert_notifications(
    notifications: KeyedTable, version: int, alerts: DataFrame
) -> None:
    red_alerts = alerts.filter(col("alert_level") == "red")
    already_notified = notifications.read(
        before=version, matching=red_alerts.select("job_id")
    )
    notifications.upsert(
        version, red_alerts.join(already_notified, "job_id", "left_anti")
    )
