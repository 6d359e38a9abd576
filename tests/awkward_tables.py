"""Small synthetic test tables with many nulls, duplicates, ties and boundary values."""

import math
import random
from datetime import datetime

from tests.support import (
    minutes_after_start,
    make_interval,
    job,
    make_ping,
    site,
    update,
)

WATER = "Production Water-Bbl"
SKEWED_JOB_ID = 7
_NULL_AND_NON_FINITE = [None, math.nan, math.inf, -math.inf]


def make_edge_case_rows() -> dict[str, list[dict]]:
    rng = random.Random(5)
    jobs = [
        _job(rng, job_id) for job_id in [*range(-3, 700), 2**62, 2**62 + 1]
    ] + _make_outlier_groups()
    return {
        "jobs": jobs,
        "time_log": _make_time_log(rng, jobs),
        "gps_pings": _make_pings(rng),
        "job_updates": _make_updates(rng),
        "well_sites": [
            *(
                site(site_id, business_region_id=rng.choice(["UTE", "ute", None]))
                for site_id in range(1, 9)
            ),
            site(9, fence_radius_m=math.nan),
            site(10, latitude=None),
            site(11, fence_radius_m=0.0),
        ],
        "contractors": [
            {"contractor_id": i, "contractor_name": rng.choice(["Acme", "acme ", None])}
            for i in range(1, 7)
        ],
    }


def _sample_with_edge_cases(
    rng: random.Random, default, edge_cases: list, probability: float = 0.04
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _job(rng: random.Random, job_id: int) -> dict:
    if job_id == SKEWED_JOB_ID:
        return job(job_id, status="in progress")
    job_type, equipment_id = rng.choice(
        [
            ("Slickline", 226),
            ("Slickline", 235),
            ("Slickline", 1104),
            (WATER, 161),
            (WATER, 9),
            ("Swabbing", 255),
        ]
    )
    amount = rng.randrange(2, 40) / 2
    contractor_id = rng.randrange(1, 9)
    hours = (
        rng.randrange(1, 6) / 4
        + (amount // 2 if job_type == "Slickline" else contractor_id // 3) / 4
    )
    labels = [
        "",
        " ",
        "YARD",
        "A  B-1",
        " lead-1",
        "A B",
        "É 1–2",
        "a.b `c`",
        "x-y z",
        "😀 ￿",
        None,
    ]
    return job(
        job_id,
        job_no=_sample_with_edge_cases(rng, f"T-{job_id}", ["T-1", "t-1", "", None]),
        status=_sample_with_edge_cases(
            rng,
            "complete",
            ["open", "in progress", "in progress", "Complete", None],
            0.15,
        ),
        equipment_name=_sample_with_edge_cases(
            rng, job_type, ["slickline", "Slickline ", "", None]
        ),
        business_equipment_id=_sample_with_edge_cases(
            rng, equipment_id, [161, 250, 239, -1, None]
        ),
        work_time=_sample_with_edge_cases(
            rng, hours, [0.0, -0.0, -1.5, 9.0, 30.0, 400.0, *_NULL_AND_NON_FINITE], 0.12
        ),
        volume=_sample_with_edge_cases(
            rng, float(rng.randrange(1, 90)), [0.0, -0.0, 5000.0, *_NULL_AND_NON_FINITE]
        ),
        quantity=_sample_with_edge_cases(
            rng, 1 if job_type == WATER else 10, [0, None]
        ),
        amount=_sample_with_edge_cases(
            rng, amount if job_type == "Slickline" else 0.0, _NULL_AND_NON_FINITE
        ),
        business_region_id=_sample_with_edge_cases(
            rng,
            rng.choice(["UTE", "NBU 1", "*CC"]),
            ["ute", "", "OTHER", "Z", None],
            0.1,
        ),
        created_date=_sample_with_edge_cases(
            rng,
            datetime(rng.choice([2024, 2025]), rng.choice([1, 2, 11, 12]), 28),
            [None],
        ),
        well_site=_sample_with_edge_cases(
            rng, f"{rng.choice('NnM')}BU {rng.randrange(8, 12)}-1", labels, 0.15
        ),
        site_id=_sample_with_edge_cases(rng, rng.randrange(1, 13), [None]),
        contractor_id=_sample_with_edge_cases(rng, contractor_id, [None]),
        worker_id=_sample_with_edge_cases(rng, rng.randrange(40), [None]),
        complete_date=rng.choice(
            [None, minutes_after_start(200), minutes_after_start(2000)]
        ),
        notes=_sample_with_edge_cases(rng, None, ["", 'a,"b"\r\nc', "ü" * 30_000]),
    )


def _make_outlier_groups() -> list[dict]:
    """Build groups with zero variance, one job, values at exactly three standard deviations, and a masked outlier."""
    groups = {
        301: [0.1] * 3,
        302: [2.0],
        303: [4.0] * 17 + [1.0, 7.0],
        304: [1.0, 1.25] * 10 + [5.0, 100.0],
    }
    return [
        job(equipment_id * 100 + i, business_equipment_id=equipment_id, work_time=hours)
        for equipment_id, group_hours in groups.items()
        for i, hours in enumerate(group_hours)
    ]


def _make_time_log(rng: random.Random, jobs: list[dict]) -> list[dict]:
    job_ids = [
        row["job_id"] for row in jobs for _ in range(rng.choice([0, 1, 2, 2, 3, 3, 4]))
    ]
    rows = []
    for job_id in [*job_ids, *[SKEWED_JOB_ID] * 900, *[None, 9999] * 10]:
        start = (
            rng.randrange(-100, 2000) * 15
            if job_id == SKEWED_JOB_ID
            else rng.randrange(16) * 15
        )
        duration = _sample_with_edge_cases(
            rng,
            rng.choice([15, 30, 45, 1.5, 20.000001]),
            [0, -0.5, -60, 1440, 1500, 4000],
            0.05,
        )
        row = make_interval(
            job_id,
            _sample_with_edge_cases(rng, start, [None]),
            _sample_with_edge_cases(rng, start + duration, [None], 0.1),
            time_type=_sample_with_edge_cases(
                rng,
                "Work",
                ["En Route", "Haul", "Waiting", "work", "Work ", None],
                0.25,
            ),
            worker_id=_sample_with_edge_cases(rng, 1, [2, None], 0.2),
            latitude=_sample_with_edge_cases(rng, 0.0, [-0.0, math.nan, None, 1.0]),
            received_at=minutes_after_start(
                start + duration + rng.choice([0, 60, 61, 9000])
            ),
        )
        redeliveries = [
            row,
            row | {"received_at": minutes_after_start(start + duration + 30)},
            row | {"end_time": None},
        ]
        rows += [
            row,
            *rng.sample(redeliveries, _sample_with_edge_cases(rng, 0, [1, 2, 3], 0.1)),
        ]
    rows += [
        make_interval(8, -3e7 - 90, -3e7),
        make_interval(8, -3e7 - 30, -3e7 + 30),
        make_interval(9, -1e7, 100),
    ]
    rng.shuffle(rows)
    return rows


def _make_pings(rng: random.Random) -> list[dict]:
    rows = []
    for job_id in [*range(60), *[SKEWED_JOB_ID] * 30, None, 9999] * 25:
        minutes = rng.randrange(
            800 if job_id == SKEWED_JOB_ID else 90
        ) * 5 + _sample_with_edge_cases(rng, 0, [1e-6])
        row = make_ping(
            job_id,
            minutes,
            inside=rng.random() < 0.75,
            worker_id=_sample_with_edge_cases(rng, 1, [2, None], 0.2),
        )
        row |= _sample_with_edge_cases(
            rng,
            {},
            [
                {"latitude": math.nan},
                {"latitude": 0.0, "longitude": 0.0},
                {"ping_time": None},
            ],
        )
        rows += [row] + _sample_with_edge_cases(
            rng,
            [],
            [[row], [row | {"received_at": minutes_after_start(minutes + 5000)}]],
            0.1,
        )
    rng.shuffle(rows)
    return rows


def _make_updates(rng: random.Random) -> list[dict]:
    rows = []
    for update_id in range(700):
        change_type = rng.choice(
            ["create", "create", "edit", "edit", "edit", "delete", "Delete"]
        )
        row = update(
            update_id,
            change_type,
            rng.randrange(4) * 700,
            **_job(rng, rng.randrange(620, 780)),
        )
        rows += [row] * _sample_with_edge_cases(rng, 1, [2], 0.1)
    rng.shuffle(rows)
    return rows
