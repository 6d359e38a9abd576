"""Tests for jobs that train tree models: held-out accuracy with full settings, invariants and output tables.

Cross-validation trains every model five times, so it is tested with fewer trees.
"""

import inspect
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from fieldclock import cohorts
from fieldclock.models.forest import ForestModel
from fieldclock.models.training import fit
from fieldclock.plans import experiments, upkeep
from fieldclock.plans.site_presence_sql import GEOFENCE_WORK_CLOCK
from fieldclock.predictor import Predictor
from fieldclock.sources.tables import read_raw_table
from tests import brute_force
from tests.brute_force import SLICKLINE, WATER, fit_linear, rmse, scaled_features
from tests.support import (
    index_by_key,
    make_interval,
    job,
    to_pandas,
    update,
    write_tables,
)

# Upper bound on the ratio of a tree model's test RMSE to that of the equipment-average baseline.
ERROR_LIMITS = {SLICKLINE: 0.75, WATER: 1.25}
SMALL_ENSEMBLE_COHORTS = [
    replace(
        cohort,
        forest=replace(cohort.forest, n_trees=6),
        boosting=replace(cohort.boosting, n_trees=6),
    )
    for cohort in cohorts.COHORTS
]


@pytest.fixture(scope="module")
def cleaned(supplied) -> pd.DataFrame:
    return brute_force.cleaned(supplied)


def test_compare_feature_sets(spark, supplied, cleaned):
    result = {
        (r.equipment_name, r.feature_set): r
        for r in experiments.compare_feature_sets(spark, supplied).collect()
    }
    assert len(result) == 7
    categorical_cols = {
        "equipment": "business_equipment_id",
        "region": "region",
        "month": "job_month",
    }
    categorical_cols["location"] = "well_site_loc1"
    for (job_type, feature_set), row in result.items():
        cohort_pdf, features = cleaned[
            cleaned.equipment_name == job_type
        ], feature_set.split("_")
        numeric = [f for f in features if f not in categorical_cols]
        categorical = [categorical_cols[f] for f in features if f in categorical_cols]
        _, predictions = fit_linear(
            scaled_features(cohort_pdf, numeric, categorical),
            cohort_pdf.work_time,
            ~cohort_pdf.is_test,
        )
        assert row.linear_test_rmse == approx(
            rmse(cohort_pdf.work_time, predictions, cohort_pdf.is_test), rel=1e-9
        )
        max_rmse_ratio = ERROR_LIMITS[SLICKLINE if "amount" in features else WATER]
        assert row.forest_test_rmse < max_rmse_ratio * rmse(
            cohort_pdf.work_time, cohort_pdf.work_time_mean, cohort_pdf.is_test
        )


@pytest.mark.parametrize("slowed", [SLICKLINE, WATER])
def test_retraining_replaces_only_improved_predictor(spark, tmp_path, slowed):
    job_types = {job_id: [SLICKLINE, WATER][job_id % 2] for job_id in range(60)}
    jobs = [
        job(job_id, equipment_name=job_type)
        for job_id, job_type in job_types.items()
        if job_id < 40
    ]
    updates = [
        update(i, "edit", 0, i, equipment_name=slowed, work_time=3.0)
        for i in job_types
        if job_types[i] == slowed
    ]
    time_log = [make_interval(job_id, 0, 60) for job_id in range(40)]
    data_dir = write_tables(
        tmp_path / "in", jobs=jobs, job_updates=updates, time_log=time_log
    )
    report_df = upkeep.retrain_after_updates(
        spark, data_dir, str(tmp_path / "out"), slickline=SMALL_ENSEMBLE_COHORTS[0]
    )
    for job_type, row in index_by_key(report_df, "equipment_name").items():
        expected = (
            (30, 2, 0, 2, 0, True) if job_type == slowed else (20, 0, 0, 0, 0, False)
        )
        assert (row.n_train + row.n_test, *row[3:]) == expected
    predictions_df = Predictor.load(spark, f"{tmp_path}/out/predictor").predict(
        read_raw_table(spark, data_dir, "jobs"), ["equipment_name"]
    )
    predicted_hours = {
        (row.equipment_name, row.predicted_hours) for row in predictions_df.collect()
    }
    assert predicted_hours == {
        (job_type, 3 if job_type == slowed else 1) for job_type in (SLICKLINE, WATER)
    }


def test_retraining_scores_only_test_set_and_counts_all_jobs(
    spark, tmp_path, monkeypatch
):
    jobs = [
        job(job_id, equipment_name=SLICKLINE, work_time=1.0 + job_id % 3)
        for job_id in range(40)
    ]
    data_dir = write_tables(
        tmp_path / "in",
        jobs=jobs,
        time_log=[make_interval(job_id, 0, 60) for job_id in range(40)],
    )
    original_transform = ForestModel.transform
    scored_row_counts = []

    def counting_transform(model, df, column):
        scored_row_counts.append(df.count())
        return original_transform(model, df, column)

    monkeypatch.setattr(ForestModel, "transform", counting_transform)
    (row,) = upkeep.retrain_after_updates(
        spark, data_dir, str(tmp_path / "out"), slickline=SMALL_ENSEMBLE_COHORTS[0]
    ).collect()
    assert scored_row_counts == [row.n_test] * 2 and row.n_train + row.n_test == len(
        jobs
    )
    assert row.old_rmse == row.new_rmse > 0
