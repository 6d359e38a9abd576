"""Streaming jobs must produce the same tables regardless of batching, duplicate input or restarts."""

import os
import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from fieldclock.cohorts import SLICKLINE
from fieldclock.models.settings import ForestSettings
from fieldclock.plans import records, records_sql
from fieldclock.predictor import Predictor
from fieldclock.sources.keyed_table import KeyedTable
from fieldclock.sources.tables import read_batches, read_table
from fieldclock.streaming import (
    alerts,
    alerts_sql,
    durations,
    durations_sql,
    job_updates,
    job_updates_sql,
)
from fieldclock.streaming.extracts import stream_upsert_extracts
from fieldclock.streaming.runner import Pace
from fieldclock.streaming.visits import stream_geofence_visits
from fieldclock.streaming.visits_sql import STREAM_GEOFENCE_VISITS
from tests.awkward_tables import make_edge_case_rows
from tests.support import (
    append_rows,
    assert_same_rows,
    minutes_after_start,
    make_delivery,
    make_interval,
    job,
    make_ping,
    run_sql,
    site,
    write_tables,
)
from tests.workbooks import build_workbook

STREAMS = [
    (durations.stream_work_minutes, ["time_log"], durations_sql.STREAM_WORK_MINUTES),
    (
        job_updates.stream_equipment_averages,
        ["job_updates"],
        job_updates_sql.STREAM_EQUIPMENT_AVERAGES,
    ),
    (
        job_updates.stream_prediction_error,
        ["job_updates"],
        job_updates_sql.STREAM_PREDICTION_ERROR,
    ),
    (stream_geofence_visits, ["gps_pings"], STREAM_GEOFENCE_VISITS),
    (alerts.stream_overrun_alerts, ["gps_pings"], alerts_sql.STREAM_OVERRUN_ALERTS),
    (
        alerts.stream_silent_job_alerts,
        ["time_log", "gps_pings"],
        alerts_sql.STREAM_SILENT_JOB_ALERTS,
    ),
]
ONE_HOUR_JOBS = [job(1, status="in progress"), job(2), job(3)]


def run_in_batches_with_failure(
    run, tables: dict, streamed_tables: list[str], tmp_path, monkeypatch
):
    """Run a job with ``streamed_tables`` arriving in four batches. The second run fails right after its first write."""
    data_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    write_tables(
        data_dir,
        **{
            name: rows[::4] if name in streamed_tables else rows
            for name, rows in tables.items()
        },
    )

    def append_batch(batch_index: int) -> None:
        for name in streamed_tables:
            append_rows(data_dir, name, tables[name][batch_index::4])

    def fail_after(write):
        def write_then_fail(table, version, *args, **kwargs):
            is_new_version = version >= table.next_version()
            write(table, version, *args, **kwargs)
            if is_new_version:
                raise OSError("simulated crash")

        return write_then_fail

    run(data_dir, output_dir)
    append_batch(1)
    with monkeypatch.context() as patch, pytest.raises(
        (OSError, StreamingQueryException), match="simulated crash"
    ):
        patch.setattr(KeyedTable, "upsert", fail_after(KeyedTable.upsert))
        patch.setattr(KeyedTable, "replace", fail_after(KeyedTable.replace))
        run(data_dir, output_dir)
    append_batch(2)
    append_batch(3)
    run(data_dir, output_dir)
    return run(data_dir, output_dir)


def read_notified_job_ids(spark, output_dir) -> list[int]:
    """Return the sorted job IDs of all notifications written, across all table versions."""
    notifications_df = spark.read.option("recursiveFileLookup", True).parquet(
        f"{output_dir}/notifications"
    )
    return sorted(row.job_id for row in notifications_df.collect())


@pytest.mark.parametrize(
    ("stream", "streamed", "sql"), STREAMS, ids=[case[0].__name__ for case in STREAMS]
)
def test_stream_matches_reference_sql_after_crash_recovery(
    spark, tmp_path, monkeypatch, stream, streamed, sql
):
    run = partial(stream, spark, pace=Pace(files_per_batch=1))
    result = run_in_batches_with_failure(
        run, make_edge_case_rows(), streamed, tmp_path, monkeypatch
    )
    assert_same_rows(result, run_sql(sql, str(tmp_path / "in")))
    if stream is alerts.stream_overrun_alerts:
        red_alert_job_ids = sorted(
            row.job_id for row in result.filter("alert_level = 'red'").collect()
        )
        assert read_notified_job_ids(spark, tmp_path / "out") == red_alert_job_ids


def test_incremental_merge_matches_reference_sql(spark, tmp_path, monkeypatch):
    run = partial(records.merge_job_updates, spark)
    result = run_in_batches_with_failure(
        run, make_edge_case_rows(), ["job_updates"], tmp_path, monkeypatch
    )
    assert_same_rows(
        result, run_sql(records_sql.MERGE_JOB_UPDATES, str(tmp_path / "in"))
    )


def test_new_jobs_are_scored_once_by_saved_predictor(spark, tmp_path, monkeypatch):
    small_forest_cohort = replace(SLICKLINE, forest=ForestSettings(n_trees=20))
    run = partial(
        job_updates.stream_predict_new_jobs, spark, slickline=small_forest_cohort
    )
    result = run_in_batches_with_failure(
        run, make_edge_case_rows(), ["job_updates"], tmp_path, monkeypatch
    )
    new_jobs_df = (
        read_table(spark, str(tmp_path / "in"), "job_updates")
        .filter(
            "change_type = 'create' AND equipment_name IN ('Slickline', 'Production Water-Bbl')"
        )
        .distinct()
    )
    predictor = Predictor.load(spark, str(tmp_path / "out" / "predictor"))
    assert_same_rows(
        result,
        predictor.predict(new_jobs_df, ["update_id", "job_id", "equipment_name"]),
    )
    assert {row.method for row in result.collect()} == {"forest", "average"}
    assert result.filter("predicted_hours IS NULL").isEmpty()


def test_upsert_keeps_latest_record_regardless_of_file_arrival_order(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(2)
    deliveries = []
    versions_by_job = {}
    for file_id in rng.sample(range(100), 12):
        minutes = rng.randrange(3)
        rows = [[rng.randrange(8), rng.choice([None, 1.5, 2.5, 3.5])] for _ in range(4)]
        for row_no, (job_id, hours) in enumerate(rows):
            versions_by_job.setdefault(job_id, {})[minutes, file_id, row_no] = (
                hours,
                file_id,
            )
        table = [["jobID", "workTime"], *rows, [0, "2 hrs"]]
        csv_text = "\n".join(
            ",".join("" if value is None else str(value) for value in row)
            for row in table
        )
        file_type, content = rng.choice(
            [("csv", csv_text.encode()), ("xlsx", build_workbook({"jobs": table}))]
        )
        deliveries.append(make_delivery(file_id, file_type, content, minutes))
    tables = {"extract_files": [*deliveries, make_delivery(100, "xlsx", b"", 9)]}

    result = run_in_batches_with_failure(
        partial(stream_upsert_extracts, spark),
        tables,
        ["extract_files"],
        tmp_path,
        monkeypatch,
    )
    expected = [
        (job_id, *versions[max(versions)], len(versions))
        for job_id, versions in sorted(versions_by_job.items())
    ]
    assert (
        sorted(result.select("job_id", "work_time", "file_id", "n_versions").collect())
        == expected
    )
    assert (
        read_batches(spark, str(tmp_path / "out"), "quarantine").count()
        == len(deliveries) + 1
    )


def test_extracts_stream_from_raw_file_directory(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    for n_files, hours in enumerate([1.0, 2.0], start=1):
        (landing_dir / f"{n_files}.csv").write_text(f"jobID,workTime\n5,{hours}\n")
        result = stream_upsert_extracts(spark, str(landing_dir), str(tmp_path / "out"))
        assert result.select("job_id", "work_time", "n_versions").collect() == [
            (5, hours, n_files)
        ]


def test_stream_raises_when_source_table_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="time_log.parquet"):
        durations.stream_work_minutes(spark, str(tmp_path))


def test_polling_stream_runs_until_stopped(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", time_log=[make_interval(1, 0, 10)])
    staging_dir = write_tables(
        tmp_path / "staged",
        time_log=[
            make_interval(1, 0, 10),
            make_interval(1, 20, 25, received_at=minutes_after_start(86)),
        ],
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            durations.stream_work_minutes, spark, data_dir, pace=Pace(poll_seconds=0.2)
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            os.link(
                f"{staging_dir}/time_log.parquet/part-0000.parquet",
                f"{data_dir}/time_log.parquet/later.parquet",
            )
            time.sleep(1)
            query.processAllAvailable()
            query.stop()
        assert future.result().collect() == [(1, 2, 0, 1, 15)]


def test_work_totals_accumulate_fractional_minutes_and_retract_late_counts(
    spark, tmp_path
):
    on_time = make_interval(1, 0, 1.5, received_at=minutes_after_start(61.5))
    late_duplicate = make_interval(1, 0, 1.5, received_at=minutes_after_start(62))
    data_dir = write_tables(
        tmp_path,
        time_log=[
            late_duplicate,
            late_duplicate,
            make_interval(2, 1, 0.75),
            make_interval(2, 5, None),
        ],
    )
    append_rows(
        data_dir,
        "time_log",
        [on_time, make_interval(1, 10, 10.5), make_interval(2, 5, None)],
    )
    append_rows(
        data_dir,
        "time_log",
        [
            on_time,
            late_duplicate,
            make_interval(2, None, 0, received_at=minutes_after_start(61)),
        ],
    )
    result = durations.stream_work_minutes(
        spark, data_dir, pace=Pace(files_per_batch=1)
    )
    assert sorted(result.collect()) == [(1, 2, 0, 0, 2), (2, 3, 1, 1, -1)]


def test_late_ping_merges_two_visits(spark, tmp_path):
    pings = [
        make_ping(1, 1430),
        make_ping(1, 1445),
        make_ping(1, 1450, inside=False),
        make_ping(1, 1455),
    ]
    data_dir = write_tables(
        tmp_path / "in", jobs=[job(1)], well_sites=[site()], gps_pings=pings
    )
    run = partial(stream_geofence_visits, spark, data_dir, str(tmp_path / "out"))
    assert sorted(run().collect()) == [
        (1, 1, minutes_after_start(1430), minutes_after_start(1430), 1),
        (1, 1, minutes_after_start(1445), minutes_after_start(1455), 2),
    ]
    append_rows(data_dir, "gps_pings", [make_ping(1, 1431), make_ping(1, 1445)])
    assert run().collect() == [
        (1, 1, minutes_after_start(1430), minutes_after_start(1455), 4)
    ]


def test_late_ping_updates_alerts_without_duplicate_notification(spark, tmp_path):
    pings = [make_ping(1, minutes) for minutes in (10, 80, 85, 95, 100, 101, 500)]
    data_dir = write_tables(
        tmp_path / "in", jobs=ONE_HOUR_JOBS, well_sites=[site()], gps_pings=pings
    )
    run = partial(alerts.stream_overrun_alerts, spark, data_dir, str(tmp_path / "out"))
    assert sorted(run().collect()) == [
        (1, "red", minutes_after_start(10), minutes_after_start(101), 1.0),
        (1, "yellow", minutes_after_start(10), minutes_after_start(95), 1.0),
    ]
    append_rows(data_dir, "gps_pings", [make_ping(1, 0)])
    assert sorted(run().collect()) == [
        (1, "red", minutes_after_start(0), minutes_after_start(95), 1.0),
        (1, "yellow", minutes_after_start(0), minutes_after_start(80), 1.0),
    ]
    assert read_notified_job_ids(spark, tmp_path / "out") == [1]


def test_silent_job_alerts_escalate_with_event_time_and_clear_on_stop_event(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "in", jobs=ONE_HOUR_JOBS, time_log=[make_interval(1, 0, None)]
    )

    def append_and_get_alerts(table_name: str, *rows: dict) -> dict:
        append_rows(data_dir, table_name, rows)
        alerts_df = alerts.stream_silent_job_alerts(
            spark, data_dir, str(tmp_path / "out")
        )
        return {row.alert_level: row.alert_time for row in alerts_df.collect()}

    assert append_and_get_alerts("gps_pings", make_ping(1, 65), make_ping(2, 79)) == {}
    assert append_and_get_alerts("gps_pings", make_ping(2, 85)) == {
        "yellow": minutes_after_start(80)
    }
    assert append_and_get_alerts("gps_pings", make_ping(None, 120)) == {
        "yellow": minutes_after_start(80),
        "red": minutes_after_start(90),
    }
    assert (
        append_and_get_alerts(
            "time_log", make_interval(1, 0, 70, received_at=minutes_after_start(300))
        )
        == {}
    )
    assert read_notified_job_ids(spark, tmp_path / "out") == [1]


def test_silent_alert_is_suppressed_when_job_closes_before_deadline(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", jobs=ONE_HOUR_JOBS, time_log=[make_interval(1, 0, None)]
    )
    run = partial(
        alerts.stream_silent_job_alerts, spark, data_dir, str(tmp_path / "out")
    )
    assert run().isEmpty()
    closed_jobs_dir = write_tables(
        tmp_path / "closed",
        jobs=[job(1, complete_date=minutes_after_start(80)), job(2), job(3)],
    )
    shutil.copytree(
        f"{closed_jobs_dir}/jobs.parquet",
        f"{data_dir}/jobs.parquet",
        dirs_exist_ok=True,
    )
    append_rows(data_dir, "gps_pings", [make_ping(2, 200)])
    assert [row.alert_level for row in run().collect()] == ["yellow"]


def test_closed_job_is_evicted_from_silent_alert_state_after_retention(spark, tmp_path):
    jobs = [
        job(1, complete_date=minutes_after_start(80)),
        job(2),
        job(3),
        job(4, status="in progress"),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        jobs=jobs,
        time_log=[make_interval(1, 0, None), make_interval(4, 0, 10)],
    )
    run = partial(
        alerts.stream_silent_job_alerts,
        spark,
        data_dir,
        str(tmp_path / "out"),
        release_days=1,
    )

    def read_job_ids(table_name: str) -> set[int]:
        state_table = KeyedTable(
            spark, f"{tmp_path}/out/{table_name}", "job_id long", ["job_id"]
        )
        return {row.job_id for row in state_table.read().collect()}

    run()
    assert (read_job_ids("watched"), read_job_ids("pending")) == ({1, 4}, {1})
    for table_name, row in (
        ("gps_pings", make_ping(4, 2000)),
        ("time_log", make_interval(1, 0, 5, received_at=minutes_after_start(3000))),
    ):
        append_rows(data_dir, table_name, [row])
        assert [(alert.job_id, alert.alert_level) for alert in run().collect()] == [
            (1, "yellow")
        ]
        assert (read_job_ids("watched"), read_job_ids("pending")) == ({4}, set())


def test_extreme_work_time_makes_alert_deadline_unreachable(spark, tmp_path):
    jobs = [job(1, status="in progress"), job(2), job(3, work_time=4.3e9)]
    data_dir = write_tables(
        tmp_path,
        jobs=jobs,
        time_log=[make_interval(1, 0, None)],
        gps_pings=[make_ping(2, 1e6)],
    )
    assert alerts.stream_silent_job_alerts(spark, data_dir).isEmpty()
