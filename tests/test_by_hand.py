"""Test reports on small boundary-case inputs against hand-computed results."""

import math
from datetime import date, datetime

import pytest
from pytest import approx

from fieldclock.catalog import all_jobs
from fieldclock.sources.tables import read_output
from tests.support import (
    minutes_after_start,
    index_by_key,
    make_interval,
    job,
    update,
    write_tables,
)

JOBS = all_jobs()
WATER = "Production Water-Bbl"


@pytest.fixture
def run(spark, tmp_path):
    """Provide a factory that writes input tables and returns a job runner. The time log defaults to one work hour per job."""

    def make_runner(jobs=(), **tables):
        write_tables(
            tmp_path,
            jobs=jobs,
            **{"time_log": [make_interval(row["job_id"], 0, 60) for row in jobs]}
            | tables,
        )
        return lambda name, *args, **kwargs: JOBS[name](
            spark, str(tmp_path), *args, **kwargs
        )

    return make_runner


def test_reconciliation_at_15_minute_tolerance_boundary(run):
    minutes_by_job = {1: 44, 2: 45, 3: 46, 4: 74, 5: 75, 6: 76, 7: 10}
    jobs = [
        *map(job, minutes_by_job),
        job(8, created_date=datetime(2025, 5, 31)),
        job(9, work_time=0.0),
    ]
    time_log = [
        *(
            make_interval(job_id, 0, duration)
            for job_id, duration in minutes_by_job.items()
        ),
        make_interval(1, None, 5),
    ]
    run_report = run(
        jobs, time_log=[*time_log, make_interval(7, 0, None, time_type=None)]
    )

    flags_by_job = {
        job_id: row[-2:]
        for job_id, row in index_by_key(run_report("duration_deltas"), "job_id").items()
    }
    too_short = (False, False)
    in_tolerance = (True, True)
    too_long = (True, False)
    assert flags_by_job == {
        1: too_short,
        2: too_short,
        3: in_tolerance,
        4: in_tolerance,
        5: too_long,
        6: too_long,
        7: too_short,
        8: (None, None),
    }
    assert run_report("reconciliation_summary").collect() == [(7, 1, 6, 1, 1, 1 / 6)]
    assert sorted(run_report("reconciliation_by_month").collect()) == [
        (date(2025, 3, 1), 7, 0, 1, 6, 1, 1 / 6, approx(0.25)),
        (date(2025, 5, 1), 1, 1, 0, 0, 0, None, None),
    ]
    log_counts_by_job = {
        row.job_id: row.n_log_rows
        for row in run_report("jobs_without_open_intervals").collect()
    }
    assert log_counts_by_job == {1: 2, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 8: 0, 9: 0}


def test_outlier_z_score_thresholds_are_exclusive(run):
    # With n jobs at the mean, the two jobs one hour above and below it have |z| = sqrt((n + 1) / 2).
    jobs = [
        job(100 * n + i, business_equipment_id=n, work_time=hours)
        for n in (7, 8, 17, 18)
        for i, hours in enumerate([3.0, 5.0] + [4.0] * n)
    ]
    actual = {
        row.job_id: (row.z_score, row.beyond_three)
        for row in run(jobs)("outlier_jobs").collect()
    }
    z_scores = {800: math.sqrt(4.5), 1700: 3, 1800: math.sqrt(9.5)}
    assert actual == {
        i + above_mean: (approx(z if above_mean else -z), i == 1800)
        for i, z in z_scores.items()
        for above_mean in (0, 1)
    }


def test_cleaning_funnel_counts_jobs_after_each_step(run):
    job_overrides = [
        {"status": "open"},
        {"work_time": 0.0},
        {"work_time": None},
        {"business_equipment_id": 1},
    ]
    job_overrides += [{"well_site": "YARD"}, {"amount": None}, {}, {}]
    jobs = [job(job_id, **overrides) for job_id, overrides in enumerate(job_overrides)]
    funnel_df = run(
        jobs, time_log=[make_interval(job_id, 0, 60) for job_id in range(7)]
    )("cleaning_funnel")
    assert sorted(funnel_df.collect()) == [
        (WATER, 0, 0, 0, 0, 0, 0, 0),
        ("Slickline", 8, 7, 6, 4, 1, 1, 1),
    ]


def test_decile_ties_rollup_subtotals_and_explained_variance(run):
    job_specs = [(226, 1.0, 10.0), (226, 3.0, 20.0), (235, 5.0, 20.0), (235, 7.0, 30.0)]
    run_report = run(
        [
            job(
                i,
                business_equipment_id=equipment_id,
                work_time=hours,
                amount=amount,
                worker_id=i,
                site_id=None,
            )
            for i, (equipment_id, hours, amount) in enumerate(job_specs)
        ]
    )
    assert sorted(run_report("amount_deciles").collect()) == [
        (1, 1, 10, 10, 1, None, 0.5),
        (3, 2, 20, 20, 4, approx(math.sqrt(2)), 1),
        (8, 1, 30, 30, 7, None, approx(7 / 6)),
    ]
    assert {
        key: row[2:]
        for key, row in index_by_key(
            run_report("duration_rollup"), "business_equipment_id"
        ).items()
    } == {
        226: (False, 2, 2, approx(math.sqrt(2))),
        235: (False, 2, 6, approx(math.sqrt(2))),
        None: (True, 4, 4, approx(math.sqrt(20 / 3))),
    }
    variance_stats = {
        row[1]: row[2:] for row in run_report("variance_by_driver").collect()
    }
    assert (
        variance_stats["business_equipment_id"] == approx((4, 2, 0.8, 0.7))
        and "site_id" not in variance_stats
    )
    assert (variance_stats["worker_id"], variance_stats["region"]) == (
        approx((4, 4, 1, None)),
        approx((4, 1, 0, 0)),
    )


def test_column_profiles(run):
    jobs = [
        job(1, amount=0.0, notes=""),
        job(2, amount=math.nan, notes="a"),
        job(3, amount=-2.0, notes="A"),
    ]
    profile = index_by_key(run(jobs)("profile_job_columns"), "column_name")
    assert profile["job_id"][1:] == (3, 0, 3, True, 0, None, 1, 3)
    assert profile["amount"][1:] == (3, 1, 2, False, 1, None, -2, 0)
    assert profile["notes"][1:] == (3, 0, 3, True, None, 1, None, None)
    assert profile["created_date"][1:] == (3, 0, 1, False, None, None, None, None)


def test_recommendations_require_five_jobs_and_break_ties_by_count_and_id(run):
    hours_by_contractor = {
        1: [1.0] * 4,
        2: [2.0] * 5,
        3: [2.0] * 5,
        4: [2.0] * 6,
        5: [2.0] * 5,
        6: [1.0] * 5,
        7: [3.0] * 9,
    }
    jobs = [
        job(100 * contractor_id + i, contractor_id=contractor_id, work_time=hours)
        for contractor_id in hours_by_contractor
        for i, hours in enumerate(hours_by_contractor[contractor_id])
    ]
    contractors = [
        {"contractor_id": contractor_id}
        for contractor_id in hours_by_contractor
        if contractor_id != 6
    ]
    ranked = sorted(
        row[2:]
        for row in run(jobs, contractors=contractors)("recommend_contractors").collect()
    )
    assert ranked == [(1, 4, None, 6, 1), (2, 2, None, 5, 1), (3, 3, None, 5, 1)]


def test_slow_streak_ends_on_missing_month_or_score_at_threshold(run):
    # With equally many jobs one hour below and above the mean, plus one at the mean, each slow job has z = 1 exactly.
    months = (
        [(2024, 12)] * 5
        + [(2025, 1)] * 5
        + [(2025, 3)] * 5
        + [(2025, 4)] * 4
        + [(2025, 5)] * 5
    )
    slow_jobs = [
        job(i, work_time=3.0, created_date=datetime(*month, 28))
        for i, month in enumerate(months)
    ]
    other_jobs = [
        job(100 + i, work_time=hours, contractor_id=2)
        for i, hours in enumerate([2.0] + [1.0] * len(slow_jobs))
    ]
    assert sorted(
        row[1:]
        for row in run(slow_jobs + other_jobs)("slow_contractor_trends").collect()
    ) == [
        (1, date(2024, 12, 1), 2, 10, 1),
        (1, date(2025, 3, 1), 1, 5, 1),
        (1, date(2025, 5, 1), 1, 5, 1),
    ]


def test_overrun_thresholds_are_exclusive(run):
    jobs = [*map(job, (75, 76, 90, 91, 1)), job(2, status="in progress")]
    time_log = [
        make_interval(duration, 0, duration) for duration in (75, 75, 76, 90, 91)
    ] + [make_interval(i, 1, None) for i in (1, 2)]
    alert_levels = {
        row.job_id: row.alert_level
        for row in run(jobs, time_log=time_log)("overrun_flags").collect()
    }
    assert alert_levels == {
        75: "green",
        76: "yellow",
        90: "yellow",
        91: "red",
        1: "green",
        2: "yellow",
    }


def test_fields_known_at_creation_compares_first_create_with_latest_completion(run):
    updates = [
        update(2, "create", 0, 1, status="open", amount=99.0),
        update(1, "create", 0, 1, status="open", volume=None),
        update(4, "edit", 5, 1, amount=77.0),
        update(3, "edit", 9, 1, well_site="other"),
        update(5, "create", 0, 2),
    ]
    stats_by_column = index_by_key(
        run(job_updates=updates)("fields_known_at_creation"), "column_name"
    )
    assert stats_by_column["amount"][1:] == (1, 1, 1, 0, 0, 1)
    assert stats_by_column["volume"][1:] == (1, 0, 1, 1, 0, 0)
    assert stats_by_column["well_site"][1:] == (1, 1, 1, 0, 1, 0)


def test_close_open_timers_uses_first_available_source_within_24_hours(
    spark, run, tmp_path
):
    open_timers = [
        make_interval(job_id, 50, None, worker_id=None) for job_id in (1, 2, 2, 3, 4)
    ]
    other_intervals = [
        make_interval(1, 50, 50, worker_id=None),
        make_interval(2, 1490, None, worker_id=None, time_type="Haul"),
        make_interval(2, 55, 60),
        make_interval(3, 1491, 1500, worker_id=None),
        make_interval(4, 50, 49, worker_id=None),
    ]
    run_report = run(
        [
            job(3, complete_date=minutes_after_start(80.5)),
            job(4, complete_date=minutes_after_start(50)),
        ],
        time_log=open_timers + other_intervals,
    )
    assert sorted(
        (row.job_id, *row[3:])
        for row in run_report("close_open_timers", f"{tmp_path}/out").collect()
    ) == [
        (1, minutes_after_start(50), "closed_copy", 0),
        (2, minutes_after_start(1490), "next_activity", 1440),
        (3, minutes_after_start(80.5), "ticket_closed", 30.5),
        (4, None, "none", 0),
    ]
    repaired_rows = read_output(spark, f"{tmp_path}/out", "repaired_time_log").collect()
    assert len(repaired_rows) == 9
    imputed_end_times = sorted(
        (row.job_id, row.end_time) for row in repaired_rows if row.end_source
    )
    assert imputed_end_times == [(2, minutes_after_start(1490))] * 2 + [
        (3, minutes_after_start(80.5))
    ]
