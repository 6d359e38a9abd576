"""Compare the linear model jobs with reference models fitted on full in-memory matrices."""

import pandas as pd
import pytest
from pytest import approx

from fieldclock.plans import experiments
from tests import brute_force
from tests.brute_force import (
    FEATURES,
    SLICKLINE,
    WATER,
    fit_linear,
    rmse,
    scaled_features,
)
from tests.support import index_by_key, to_pandas


@pytest.fixture(params=["supplied", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def slickline(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    pdf = brute_force.cleaned(data_dir).query("equipment_name == @SLICKLINE")
    return pdf, scaled_features(pdf, *FEATURES[SLICKLINE])


def logged(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    pdf = brute_force.logged(data_dir)
    all_rows_mask = pdf.is_test | True
    return pdf, scaled_features(
        pdf, ["volume", "quantity", "amount"], ["business_equipment_id"], all_rows_mask
    )


def test_compare_targets(spark, data_dir):
    pdf, features = logged(data_dir)
    targets = {"work_time": pdf.work_time * 60, "total_time": pdf.total_time}
    result = index_by_key(experiments.compare_targets(spark, data_dir), "target_name")
    for target, other_target in (targets, reversed(targets)):
        _, predicted = fit_linear(features, targets[target], ~pdf.is_test)
        assert result[target].test_rmse == approx(
            rmse(targets[target], predicted, pdf.is_test), rel=1e-9
        )
        assert result[target].cross_rmse == approx(
            rmse(targets[other_target], predicted, pdf.is_test), rel=1e-9
        )


def test_compare_pooled_vs_cohort(spark, data_dir):
    def fit_predict(pdf: pd.DataFrame) -> pd.Series:
        return fit_linear(
            scaled_features(pdf, *FEATURES[SLICKLINE]), pdf.work_time, ~pdf.is_test
        )[1]

    cleaned_pdf = brute_force.cleaned(data_dir).assign(pooled=fit_predict)
    result = index_by_key(
        experiments.compare_pooled_vs_cohort(spark, data_dir), "equipment_name"
    )
    for job_type, pdf in cleaned_pdf.groupby("equipment_name"):
        errors = [
            rmse(pdf.work_time, predicted, pdf.is_test)
            for predicted in (pdf.pooled, fit_predict(pdf))
        ]
        assert result[job_type][1:] == approx(
            ((~pdf.is_test).sum(), pdf.is_test.sum(), *errors), rel=1e-9
        )


def test_compare_trim_thresholds(spark, data_dir):
    cohorts_by_width = {
        width: brute_force.cleaned(data_dir, width).groupby("equipment_name")
        for width in (2, 3)
    }
    result = experiments.compare_trim_thresholds(spark, data_dir).collect()
    assert len(result) == 4
    for row in result:
        trimmed_pdf, common_pdf = (
            cohorts_by_width[width].get_group(row.equipment_name)
            for width in (row.trim_width, 3)
        )
        is_inlier = common_pdf.index.isin(trimmed_pdf.index)
        hours = common_pdf.work_time
        train_mask = is_inlier & ~common_pdf.is_test
        test_mask = is_inlier & common_pdf.is_test
        _, predicted = fit_linear(
            scaled_features(common_pdf, *FEATURES[row.equipment_name], train_mask),
            hours,
            train_mask,
        )
        baseline_rmse = rmse(
            trimmed_pdf.work_time, trimmed_pdf.work_time_mean, trimmed_pdf.is_test
        )
        errors = rmse(hours, predicted, test_mask), rmse(
            hours, predicted, common_pdf.is_test
        )
        assert row[2:] == approx(
            (train_mask.sum(), test_mask.sum(), baseline_rmse, *errors), rel=1e-9
        )


def test_water_contractor_model(spark, data_dir):
    cleaned_pdf = brute_force.cleaned(data_dir)
    pdf = cleaned_pdf[cleaned_pdf.equipment_name == WATER]
    hours, test_mask = pdf.work_time, pdf.is_test
    features = scaled_features(
        pdf.fillna({"contractor_id": -1}),
        [],
        ["business_equipment_id", "contractor_id"],
    )
    _, predicted = fit_linear(features, hours, ~test_mask)
    counts = (
        (~test_mask).sum(),
        test_mask.sum(),
        pdf.contractor_id[~test_mask].nunique(),
    )
    errors = (
        rmse(hours, predicted, ~test_mask),
        rmse(hours, predicted, test_mask),
        rmse(hours, pdf.work_time_mean, test_mask),
    )
    assert tuple(experiments.water_contractor_model(spark, data_dir).first()) == approx(
        (*counts, *errors), rel=1e-9
    )


def test_monthly_backtest(spark, data_dir):
    pdf, _ = slickline(data_dir)
    month = pdf.created_date.dt.to_period("M").dt.start_time.dt.date
    hours = pdf.work_time
    result = index_by_key(experiments.monthly_backtest(spark, data_dir), "month_start")
    assert sorted(result) == sorted(set(month))[1:]
    for month_start, row in result.items():
        for error, train_mask in (
            (row.forecast_rmse, month < month_start),
            (row.hindsight_rmse, month <= month_start),
        ):
            _, predicted = fit_linear(
                scaled_features(pdf, *FEATURES[SLICKLINE], train_mask),
                hours,
                train_mask,
            )
            assert error == approx(
                rmse(hours, predicted, month == month_start), abs=1e-6
            )
