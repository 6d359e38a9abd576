"""Test approximate, sampling-based and iterative jobs against exact results or invariants."""

import math

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from fieldclock.models.segments import with_segments
from fieldclock.operators.cleaning import trim_recorded_hours
from fieldclock.plans import cleaning_sql, contractors, features, overruns, time_log
from fieldclock.sources.tables import create_local_dataframe, read_table
from tests import brute_force
from tests.awkward_tables import make_edge_case_rows
from tests.support import assert_same_rows, run_sql, to_pandas, write_tables


@pytest.fixture(params=["supplied", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_quantile(
    estimate: float, values: list[float], quantile: float, relative_error: float
) -> None:
    min_rank = max(math.floor((quantile - relative_error) * len(values)), 1)
    max_rank = min(math.ceil((quantile + relative_error) * len(values)), len(values))
    assert (
        sorted(values)[min_rank - 1] - 1e-9
        <= estimate
        <= sorted(values)[max_rank - 1] + 1e-9
    )


def test_approx_distinct_counts(spark, data_dir):
    sql = """
        SELECT coalesce(strftime(start_time, '%Y-%m'), 'all'), count(*),
            count(DISTINCT job_id), count(DISTINCT time_log.worker_id), count(DISTINCT site_id)
        FROM time_log LEFT JOIN jobs USING (job_id)
        WHERE start_time IS NOT NULL GROUP BY ROLLUP (strftime(start_time, '%Y-%m'))"""
    exact_rows = sorted(
        tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()
    )
    for approx_row, exact_row in zip(
        sorted(time_log.approx_distinct_counts(spark, data_dir).collect()),
        exact_rows,
        strict=True,
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == approx(exact_row[2:], rel=0.03)


def test_approx_interval_quantiles(spark, data_dir):
    sql = """
        SELECT time_type, date_trunc('month', start_time)::DATE, list((epoch_us(end_time) - epoch_us(start_time)) / 6e7)
        FROM time_log WHERE time_type IN ('Work', 'En Route', 'Haul', 'Waiting') AND end_time >= start_time
        GROUP BY ALL"""
    exact_rows = sorted(
        tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()
    )
    approx_rows = sorted(time_log.approx_interval_quantiles(spark, data_dir).collect())
    for row, (*key, minutes) in zip(approx_rows, exact_rows, strict=True):
        assert (*row[:3], row.max_minutes) == (*key, len(minutes), approx(max(minutes)))
        for percentile in (50, 90, 99):
            assert_near_quantile(
                row[f"p{percentile}_minutes"], minutes, percentile / 100, 0.002
            )


def test_approx_overrun_thresholds(spark, data_dir):
    sql = f"""
        WITH {cleaning_sql.EXPECTED_HOURS},
        logged AS (
            SELECT job_id, sum(epoch_us(end_time) - epoch_us(start_time)) / 3.6e9 AS hours
            FROM time_log WHERE time_type = 'Work' GROUP BY job_id)
        SELECT equipment_name, business_equipment_id, list(hours / expected_hours)
        FROM jobs JOIN expectations USING (equipment_name, business_equipment_id) JOIN logged USING (job_id)
        WHERE status = 'complete' AND hours > 0 AND expected_hours > 0 GROUP BY ALL"""
    exact_rows = sorted(
        tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()
    )
    approx_rows = sorted(overruns.approx_overrun_thresholds(spark, data_dir).collect())
    for row, (*key, ratios) in zip(approx_rows, exact_rows, strict=True):
        assert row[:3] == (*key, len(ratios))
        assert_near_quantile(row.yellow_factor, ratios, 0.8, 0.005)
        assert_near_quantile(row.red_factor, ratios, 0.95, 0.005)


def test_exact_size_split(spark, data_dir, many_partitions):
    result = to_pandas(features.exact_size_split(spark, data_dir))
    assert sorted(result.job_id) == list(brute_force.cleaned(data_dir).index)
    for _, cohort in result.groupby("equipment_name"):
        is_test, fold_sizes = cohort.split_name == "test", list(
            cohort.groupby("fold_no").size()
        )
        assert set(cohort.n_cohort) == {len(cohort)}
        assert set(cohort.n_test) == {is_test.sum()} == {math.ceil(len(cohort) / 4)}
        assert cohort.fold_no.isna().equals(is_test)
        assert fold_sizes == [
            len(fold) for fold in np.array_split(range((~is_test).sum()), 5)
        ]
        assert abs(cohort.job_id.rank().corr(is_test)) < 4 / math.sqrt(len(cohort))


def test_exact_size_split_ignores_row_order(spark, awkward, tmp_path):
    reordered_dir = write_tables(
        tmp_path, **{name: rows[::-1] for name, rows in make_edge_case_rows().items()}
    )
    assert_same_rows(
        features.exact_size_split(spark, reordered_dir),
        features.exact_size_split(spark, awkward),
    )


def test_contractor_site_effects(spark, data_dir):
    result = to_pandas(
        contractors.contractor_site_effects(spark, data_dir)
    ).sort_values("contractor_id")
    for job_type, cohort in (
        brute_force.cleaned(data_dir).dropna().groupby("equipment_name")
    ):
        design_matrix = pd.get_dummies(
            cohort[["contractor_id", "site_id"]].astype("category")
        ).to_numpy(float)
        residuals = cohort.work_time - cohort.work_time_mean
        mean_hours = cohort.work_time.mean()
        effects = np.linalg.solve(
            design_matrix.T @ design_matrix + 5 * np.eye(design_matrix.shape[1]),
            design_matrix.T @ residuals,
        )
        actual = result[result.equipment_name == job_type]
        by_contractor = cohort.groupby("contractor_id")
        assert list(actual.n_sites) == list(by_contractor.site_id.nunique())
        assert list(actual.raw_hours) == approx(
            list(mean_hours + residuals.groupby(cohort.contractor_id).mean())
        )
        assert list(actual.adjusted_hours) == approx(
            mean_hours + effects[: len(by_contractor)], abs=1e-8
        )


def test_segment_contractors(spark, data_dir):
    result = to_pandas(contractors.segment_contractors(spark, data_dir)).sort_values(
        "contractor_id"
    )
    for job_type, cohort in (
        brute_force.cleaned(data_dir)
        .query("work_time_mean > 0")
        .groupby("equipment_name")
    ):
        ratio_stats = (
            (cohort.work_time / cohort.work_time_mean)
            .groupby(cohort.contractor_id)
            .agg(["size", "mean", "std"])
        )
        actual = result[result.equipment_name == job_type]
        np.testing.assert_allclose(
            actual[["n_jobs", "mean_ratio", "std_ratio"]],
            ratio_stats[ratio_stats["size"] >= 5],
        )
        points = actual[["mean_ratio", "std_ratio"]]
        centroids = points.groupby(actual.segment_no).mean()
        assert (
            list(centroids.index) == [1, 2, 3]
            and centroids.mean_ratio.is_monotonic_increasing
        )
        np.testing.assert_allclose(
            actual[["centre_mean", "centre_std"]], centroids.loc[actual.segment_no]
        )
        distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
            axis=2
        )
        assert list(distances.argmin(axis=1) + 1) == list(actual.segment_no)


def test_one_segment_per_distinct_point_when_fewer_than_k(spark):
    points_df = create_local_dataframe(
        spark, [(2, 0), (1, 5), (2, 0)], "x double, y double"
    )
    assert sorted(with_segments(points_df, ["x", "y"], 3).collect()) == [
        (1, 5, 1, [1, 5]),
        *[(2, 0, 2, [2, 0])] * 2,
    ]
