"""Unit tests for individual operators on handcrafted and random data."""

import math
import random
import statistics
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit
from pytest import approx

from fieldclock.functions import stats
from fieldclock.functions.geo import EARTH_RADIUS_M, great_circle_metres
from fieldclock.operators import (
    cleaning,
    correlation,
    durations,
    intervals,
    ordering,
    profiling,
    trimming,
)
from fieldclock.operators.encoding import Encoding, FeatureSet
from fieldclock.sources import schemas
from fieldclock.sources.tables import create_local_dataframe
from tests.support import minutes_after_start, index_by_key, make_interval, job

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def make_grouped_df(spark, **groups: list):
    return create_local_dataframe(
        spark,
        [(key, x) for key, values in groups.items() for x in values],
        "key string, x double",
    )


def test_derives_site_locations_and_region(spark):
    labels = {
        "NBU 921-35-A": ("NBU", "921"),
        "STATE PAD 3": ("STATE", "PAD 3"),
        "A-1  B-2": ("A-1", " B"),
        " -": ("", ""),
        "YARD": ("YARD", None),
        "NO BREAK 1–2": ("NO BREAK", "1–2"),
        None: (None, None),
    }
    regions = {"*CC": "*CC", "ute": "OTHER", "UTE ": "OTHER", None: "OTHER"}
    rows = [
        job(0, well_site=label, business_region_id=region)
        for label in labels
        for region in regions
    ]
    for row in cleaning.with_derived_fields(
        spark.createDataFrame(rows, schemas.JOBS)
    ).collect():
        assert (row.well_site_loc1, row.well_site_loc2) == labels[row.well_site]
        assert row.region == regions[row.business_region_id]


def test_work_minutes_are_summed_before_rounding(spark):
    time_log = [
        make_interval(1, 0, 1.5),
        make_interval(1, 0, 1.5),
        make_interval(2, 0, 1500.5),
        make_interval(3, 0.5, 0),
        make_interval(4, 0, None),
    ]
    time_log += [
        make_interval(5, 90, 150),
        make_interval(6, 0, 10, time_type="work"),
        make_interval(None, 0, 10),
    ]
    result = durations.work_minutes(spark.createDataFrame(time_log, schemas.TIME_LOG))
    assert sorted(result.collect()) == [
        (1, 2, 3, 3),
        (2, 1, 1500, 60),
        (3, 1, -1, 1439),
        (4, 1, 0, 0),
        (5, 1, 60, 60),
    ]


def test_work_minutes_avoid_int64_microsecond_overflow(spark):
    time_log_df = spark.createDataFrame(
        [make_interval(1, 0, 4e9)] * 100, schemas.TIME_LOG
    )
    assert durations.work_minutes(time_log_df).first().full_minutes == 400 * 10**9


def test_single_pass_outlier_trimming(spark, either_summary_size):
    df = make_grouped_df(
        spark,
        outlier=[1] * 11 + [100, None],
        too_few=[1] * 9 + [100],
        on_bounds=[4.1] * 17 + [1.1, 7.1],
        constant=[0.1] * 3,
        single=[5],
    )
    trimmed_stats_df = (
        trimming.trim_outliers(df, ["key"], "x")
        .groupBy("key", "x_mean", "x_std")
        .count()
    )
    assert {
        key: row[1:] for key, row in index_by_key(trimmed_stats_df, "key").items()
    } == {
        "outlier": (1, 0, 11),
        "too_few": (approx(10.9), approx(statistics.stdev([1] * 9 + [100])), 10),
        "on_bounds": (approx(4.1), approx(1), 19),
        "constant": (0.1, 0, 3),
    }


def test_iterative_trimming_removes_masked_outliers(spark, either_summary_size):
    df = make_grouped_df(
        spark, layered=[1, 2] * 10 + [50, 1e4, 1e12], calm=[1, 2, 3], single=[1]
    )
    result = trimming.trim_until_stable(df, ["key"], "x").select(
        "key", "n_before", "n_trims", "n", "mean", "high"
    )
    assert sorted(result.collect()) == [
        ("calm", 3, 0, 3, 2, 3),
        ("layered", 23, 3, 20, 1.5, 2),
    ]


def test_histogram_edges(spark, either_summary_size):
    bins = profiling.histogram(
        make_grouped_df(spark, spread=[0, 2.5, 5, None], flat=[0.1]), ["key"], "x", 2
    )
    assert sorted(bins.collect()) == [
        ("flat", 1, approx(-0.4), approx(0.1), 0),
        ("flat", 2, approx(0.1), approx(0.6), 1),
        ("spread", 1, 0, 2.5, 1),
        ("spread", 2, 2.5, 5, 2),
    ]


def test_histogram_counts_match_exact_arithmetic(spark):
    groups = {
        "tenths": [number / 10 for number in range(1, 52)],
        "negative": [number / 100 for number in range(-170, 181, 7)],
        "beside an edge": [0.1, 0.29999999999999993, 0.3, 0.30000000000000004, 5.1],
        "vast": [-1e300, 1e298, 1e300],
    }
    expected = Counter({("flat", 26): 3})
    for key, values in groups.items():
        low, *_, high = exact_values = [Fraction(repr(value)) for value in values]
        expected.update(
            (key, min((value - low) * 50 // (high - low) + 1, 50))
            for value in exact_values
        )
    bins = profiling.histogram(
        make_grouped_df(spark, flat=[0.7] * 3, **groups), ["key"], "x"
    ).collect()
    assert (
        Counter({(row.key, row.bin_no): row.n_rows for row in bins}) == expected
        and len(bins) == 250
    )


def test_running_totals_accumulate_across_range_partitions(
    spark, many_partitions, either_summary_size
):
    rng = random.Random(1)
    groups = {
        "hot": rng.sample(range(10_000), 700),
        "cold": [5, 3],
        None: list(range(100)),
    }
    df = create_local_dataframe(
        spark,
        [(key, x) for key, values in groups.items() for x in values],
        "key string, x long",
    )
    result = ordering.with_running_totals(
        df, ["key"], [desc("x")], {"so_far": col("x")}, is_summary=True
    )
    assert set(result.collect()) == {
        (key, x, running_total, sum(values))
        for key, values in groups.items()
        for x, running_total in zip(
            sorted(values)[::-1], accumulate(sorted(values)[::-1]), strict=True
        )
    }


def test_exact_median(spark, many_partitions, either_summary_size):
    rng = random.Random(2)
    groups = {
        f"size {n}": [rng.randrange(n) / 4 for _ in range(n)]
        for n in [*range(1, 12), 400, 401]
    }
    medians = ordering.exact_median(make_grouped_df(spark, **groups), ["key"], "x")
    assert dict(medians.collect()) == {
        key: statistics.median(values) for key, values in groups.items()
    }


@few_examples
@given(st.randoms(use_true_random=True))
def test_range_aggregates_match_nested_loop_join(spark, rng):
    def random_timestamp():
        return minutes_after_start(
            rng.randrange(-12, 12) * rng.choice([1 / 6e7, 1, 700, 4e6])
        )

    spans = [
        (rng.randrange(3), random_timestamp(), random_timestamp()) for _ in range(150)
    ]
    points = [
        (rng.randrange(1, 4), random_timestamp(), rng.random()) for _ in range(100)
    ]
    result = intervals.summarize_points(
        create_local_dataframe(
            spark, spans, "key int, start_time timestamp_ntz, end_time timestamp_ntz"
        ),
        create_local_dataframe(spark, points, "key int, time timestamp_ntz, x double"),
        ["key"],
        "time",
        sums={"n": lit(1)},
        maxima={"largest": col("x")},
    )
    values_by_span = {
        span: [
            x for key, time, x in points if key == span[0] and span[1] <= time < span[2]
        ]
        for span in spans
    }
    assert sorted(result.collect()) == sorted(
        (*span, len(xs), max(xs)) for span, xs in values_by_span.items() if xs
    )


@few_examples
@given(st.randoms(use_true_random=True))
def test_interval_union_matches_brute_force(spark, rng):
    starts = [rng.randrange(-30, 30) * 10 for _ in range(400)]
    spans = [
        (
            rng.randrange(80),
            start,
            start + rng.choice([-10, 0, 10, 10, 20, 60, 120, 250]),
        )
        for start in starts
    ]
    timestamp_spans = [
        (key, minutes_after_start(start), minutes_after_start(end))
        for key, start, end in spans + spans[:50]
    ]
    df = create_local_dataframe(
        spark,
        timestamp_spans,
        "key int, start_time timestamp_ntz, end_time timestamp_ntz",
    )
    result = index_by_key(intervals.summarize_interval_union(df, "key"), "key")
    assert result.keys() == {key for key, start, end in spans if start < end}
    for key, row in result.items():
        minutes = [
            minute
            for span_key, start, end in set(spans)
            if span_key == key
            for minute in range(start, end)
        ]
        covered = set(minutes)
        assert row.net_micros == len(covered) * 6e7
        assert row.n_stretches == sum(minute - 1 not in covered for minute in covered)
        assert row.has_overlap == (len(minutes) > len(covered))


@pytest.mark.parametrize("n_levels", [3, 200])
def test_encoding_sorts_levels_by_value_and_maps_unseen_to_null(spark, n_levels):
    known_levels = [9 + 76 * i for i in range(n_levels)]
    df = create_local_dataframe(
        spark,
        [(0.5, code) for code in [*reversed(known_levels), None, -1]],
        "x double, code long",
    )
    encoding = Encoding.learn(
        df.filter("code IS DISTINCT FROM -1"), FeatureSet(("x",), ("code",))
    )
    assert encoding.names[:4] == ["x", "code_9", "code_85", "code_161"]
    positions = dict(encoding.with_positions(df).drop("x").collect())
    assert positions == {
        code: 1 + known_levels.index(code) for code in known_levels
    } | {None: None, -1: None}


def test_aggregates_on_constant_and_missing_values(spark):
    df = create_local_dataframe(
        spark,
        [(0.1, 1, 2), (0.1, 2, 4), (0.1, 3, 6), (0.1, None, 0)],
        "c double, x double, y double",
    )
    c, x, y = map(col, df.columns)
    agg_exprs = (
        stats.sample_std(c),
        stats.correlation(c, x),
        stats.slope(x, c),
        stats.r_squared(c, x),
    )
    assert df.repartition(3).select(*agg_exprs).first() == (0, None, None, None)
    assert df.select(stats.correlation(x, y), stats.r_squared(x, y)).first() == approx(
        (1, -6)
    )


def test_correlations_handle_large_ids_and_constant_columns(spark):
    hours = [1.0, 4.0, 2.0, 8.0, 5.0]
    kinds = list("abbab")
    rows = [
        (2**62 + i, 0.1, x, kind)
        for i, (x, kind) in enumerate(zip(hours, kinds, strict=True))
    ]
    df = create_local_dataframe(
        spark, rows, "id long, constant double, hours double, kind string"
    )
    result = {
        (a, b): r
        for a, b, r in correlation.correlate_all(
            df, {"kind": ["a", "b", "unused"]}
        ).collect()
    }
    assert result["id", "hours"] == approx(statistics.correlation(range(5), hours))
    assert result["hours", "kind_a"] == approx(
        statistics.correlation(hours, [kind == "a" for kind in kinds])
    )
    assert (result["kind_a", "kind_b"], result["hours", "hours"]) == (approx(-1), 1)
    assert {r for (a, _), r in result.items() if a in ("constant", "kind_unused")} == {
        None
    }
    assert all(result[b, a] == r for (a, b), r in result.items())


def test_great_circle_distances(spark):
    endpoints = [
        (0, 0, 0, 90),
        (10, 20, -10, -160),
        (0, 179.5, 0, -179.5),
        (40, -109, 40, -109),
        (None, 0, 0, 0),
    ]
    df = create_local_dataframe(
        spark, endpoints, "a double, b double, c double, d double"
    )
    metres = [
        row[0]
        for row in df.select(great_circle_metres(*map(col, df.columns))).collect()
    ]
    assert metres == [
        *(
            approx(EARTH_RADIUS_M * math.radians(degrees))
            for degrees in (90, 180, 1, 0)
        ),
        None,
    ]
