"""Tests for model training on small inputs with known exact results."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql.functions import col, lit, when
from pytest import approx

from fieldclock.models import bins, effects, mllib
from fieldclock.models import data as data_module
from fieldclock.models.data import TrainingData, with_split
from fieldclock.models.settings import BoostingSettings, ForestSettings, LinearSettings
from fieldclock.models.training import (
    cross_validate,
    fit,
    clear_fit_cache,
    load_model,
    save_model,
)
from fieldclock.operators.encoding import FeatureSet
from tests import brute_force
from tests.support import assert_same_rows, index_by_key, to_pandas

FEATURES = FeatureSet(("size", "depth"), ("kind", "month"))


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    rng, n = np.random.default_rng(3), 160
    columns = {
        "size": rng.normal(size=n),
        "depth": rng.integers(5, size=n),
        "month": rng.choice([2, 10, 11], n),
    }
    pdf = pd.DataFrame(
        columns | {"job_id": range(n), "kind": rng.choice(["a", "A", "b.c", "ü"], n)}
    )
    return pdf.assign(
        work_time=pdf["size"].abs()
        + (pdf.kind == "a")
        + pdf.depth / 4
        + rng.normal(0, 0.2, n)
    )


@pytest.fixture
def data(spark, table) -> TrainingData:
    return TrainingData.of(with_split(spark.createDataFrame(pa.table(table))), FEATURES)


def predict(model, df) -> np.ndarray:
    return (
        to_pandas(model.transform(df, "predicted"))
        .sort_values("job_id")
        .predicted.to_numpy()
    )


def build_training_matrix(table: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    pdf = brute_force.with_split(table)
    features = brute_force.scaled_features(pdf, FEATURES.numeric, FEATURES.categorical)
    return features[~pdf.is_test].to_numpy(), pdf.work_time[~pdf.is_test].to_numpy()


def make_training_data(spark, features: FeatureSet, **columns) -> TrainingData:
    df = spark.createDataFrame(
        pa.table(pd.DataFrame(columns).reset_index(names="job_id"))
    )
    return TrainingData.of(with_split(df, test_share=0), features)


@pytest.mark.parametrize(
    ("max_depth", "min_split", "min_leaf"),
    [(None, 2, 1), (3, 2, 1), (None, 15, 2), (6, 2, 8)],
)
def test_tree_matches_exhaustive_split_search(
    data, table, max_depth, min_split, min_leaf
):
    settings = ForestSettings(
        n_trees=3,
        bootstrap=False,
        max_depth=max_depth,
        min_split=min_split,
        min_leaf=min_leaf,
    )
    effective_min_leaf = max(min_leaf, min_split / 2)
    expected = brute_force.tree_predictions(
        *build_training_matrix(table),
        max_depth or math.inf,
        min_split,
        effective_min_leaf,
    )
    assert predict(fit(data, settings), data.train) == approx(expected)


@pytest.mark.parametrize("examples_per_task", [data_module.EXAMPLES_PER_TASK, 25])
def test_boosting_applies_learning_rate_after_first_tree_for_any_task_count(
    data, table, monkeypatch, examples_per_task
):
    monkeypatch.setattr(data_module, "EXAMPLES_PER_TASK", examples_per_task)
    clear_fit_cache()
    x, y = build_training_matrix(table)
    expected = brute_force.tree_predictions(x, y, 3, 10, 5)
    for _ in range(7):
        expected += 0.3 * brute_force.tree_predictions(x, y - expected, 3, 10, 5)
    settings = BoostingSettings(
        n_trees=8, learning_rate=0.3, max_depth=3, min_split=10, min_leaf=5
    )
    assert predict(fit(data, settings), data.train) == approx(expected)


@pytest.mark.parametrize("max_features", ["all", "sqrt"])
def test_boosting_trains_on_bins_and_matches_row_level_fit(
    spark, monkeypatch, max_features
):
    rng = np.random.default_rng(5)
    n = 30_000
    n_bins = 16
    x = rng.lognormal(0, 3, n) - 1
    kind = rng.choice(["a", "b", "c", None], n)
    hours = np.log(x + 1) + 2 * (kind == "a") + rng.normal(size=n)
    data = make_training_data(
        spark,
        FeatureSet(("x", "fixed"), ("kind",)),
        x=x,
        fixed=7,
        kind=kind,
        work_time=hours,
    )
    original_train, example_counts = mllib._train, []

    def spy_train(examples, estimator):
        example_counts.append(examples.count())
        return original_train(examples, estimator)

    monkeypatch.setattr(mllib, "_train", spy_train)
    monkeypatch.setattr(bins, "WEIGHTED_PER_TASK", 50)
    settings = BoostingSettings(
        n_trees=5, max_features=max_features, max_depth=5, min_leaf=600, n_bins=n_bins
    )
    model = fit(data, settings)
    assert sum(example_counts) <= 2 * (n_bins + 1) * 4

    tree_params = {
        "featureSubsetStrategy": max_features,
        "maxDepth": 5,
        "minInstancesPerNode": 600,
        "maxBins": n_bins,
    }
    reference_model = fit(
        data, GBTRegressor(maxIter=5, stepSize=0.05, seed=settings.seed, **tree_params)
    )
    edge_cases = enumerate([*model.cuts["x"], -math.inf, math.inf, math.nan, None], n)
    unseen_df = spark.createDataFrame(
        [(*case, 8, "new") for case in edge_cases], ["job_id", "x", "fixed", "kind"]
    )
    df = unseen_df.unionByName(data.rows.select(unseen_df.columns))
    np.testing.assert_allclose(
        predict(model, df), predict(reference_model, df), rtol=0, atol=1e-10
    )


def test_boosting_counts_each_binned_row_toward_min_leaf(spark):
    data = make_training_data(
        spark,
        FeatureSet((), ("kind",)),
        kind=list("aaaaabbb"),
        work_time=[1.0] * 5 + [9.0] * 3,
    )
    for min_leaf, expected in {3: [1] * 5 + [9] * 3, 4: [4] * 8, 5: [4] * 8}.items():
        assert predict(
            fit(data, BoostingSettings(n_trees=2, min_leaf=min_leaf)), data.rows
        ) == approx(expected)


def test_nodes_smaller_than_min_split_are_not_split(spark):
    data = make_training_data(
        spark, FeatureSet(("x",)), x=range(8), work_time=[1.0] * 4 + [9.0] * 4
    )
    for min_split, expected in {8: [1] * 4 + [9] * 4, 9: [5] * 8}.items():
        settings = ForestSettings(n_trees=1, bootstrap=False, min_split=min_split)
        assert predict(fit(data, settings), data.rows) == approx(expected)


def test_high_bin_count_captures_step_in_distribution_tail(spark):
    x = np.arange(5000.0)
    data = make_training_data(
        spark, FeatureSet(("x",)), x=x, work_time=np.where(x < 4985, 1.0, 10.0)
    )
    assert predict(
        fit(data, ForestSettings(n_trees=1, bootstrap=False, n_bins=5000)), data.rows
    )[-15:] == approx(10)


def test_forest_counts_each_row_with_identical_features_toward_min_leaf(spark):
    data = make_training_data(
        spark,
        FeatureSet((), ("kind",)),
        kind=list("aaaabbb"),
        work_time=[1.0] * 4 + [8.0] * 3,
    )
    for min_leaf, expected in {3: [1] * 4 + [8] * 3, 4: [4] * 7}.items():
        model = fit(data, ForestSettings(n_trees=1, bootstrap=False, min_leaf=min_leaf))
        assert predict(model, data.rows) == approx(expected)
    assert not model.importances().any()


def test_null_training_category_is_encoded_as_all_zeros(spark):
    data = make_training_data(
        spark,
        FeatureSet((), ("kind",)),
        kind=["a", "b", None, None],
        work_time=[1.0, 2.0, 7.0, 9.0],
    )
    assert predict(
        fit(data, ForestSettings(n_trees=1, bootstrap=False)), data.rows
    ) == approx([1, 2, 8, 8])


def test_sqrt_max_features_samples_features_uniformly(spark):
    rng = np.random.default_rng(1)
    columns = {name: rng.normal(size=200) for name in "abcd"}
    data = make_training_data(
        spark, FeatureSet(tuple(columns)), **columns, work_time=columns["a"]
    )
    stump_settings = ForestSettings(n_trees=800, max_depth=1)
    assert fit(data, stump_settings).importances() == approx([1, 0, 0, 0])
    assert fit(data, replace(stump_settings, max_features="sqrt")).importances()[
        0
    ] == approx(0.5, abs=0.06)


def test_forest_ignores_partitioning_and_test_labels(data):
    settings = ForestSettings(n_trees=170, max_features="sqrt")
    expected = predict(fit(data, settings), data.rows)
    corrupted_label = when(col("split_name") == "test", 1e6).otherwise(col("work_time"))
    modified_data = replace(
        data,
        rows=data.rows.withColumn("work_time", corrupted_label).repartition(5, "kind"),
    )
    clear_fit_cache()
    assert list(predict(fit(modified_data, settings), data.rows)) == list(expected)


def test_fit_reuses_cached_model_unless_rows_features_or_settings_change(data):
    settings = ForestSettings(n_trees=1, max_depth=1)
    cached_model = fit(data, settings)
    single_row_delta = (col("job_id") == data.train.first().job_id).cast("int")
    assert fit(replace(data, rows=data.rows.repartition(3)), settings) is cached_model
    assert fit(data, replace(settings, seed=1)) is not cached_model
    assert (
        fit(TrainingData.of(data.rows, FeatureSet(("size",))), settings)
        is not cached_model
    )
    for column in ("work_time", "depth"):
        assert (
            fit(
                replace(
                    data,
                    rows=data.rows.withColumn(column, col(column) + single_row_delta),
                ),
                settings,
            )
            is not cached_model
        )


@pytest.mark.parametrize(
    "settings",
    [ForestSettings(n_trees=90), BoostingSettings(n_trees=5), LinearSettings()],
)
def test_cross_validation_matches_per_fold_fits(data, settings):
    data = TrainingData.of(
        data.rows, FeatureSet(("depth",), ("kind", "month"))
    ).refolded(3)
    metrics_by_fold = index_by_key(cross_validate(data, [settings]), "fold_no")
    assert metrics_by_fold.keys() == {0, 1, 2}
    for fold, metrics in metrics_by_fold.items():
        model = fit(
            replace(data, rows=data.rows.where(col("fold_no") != fold)), settings
        )
        held_out_pdf = to_pandas(
            model.transform(data.rows.where(col("fold_no") == fold), "predicted")
        )
        mse = ((held_out_pdf.work_time - held_out_pdf.predicted) ** 2).mean()
        assert (metrics.rmse, metrics.r2) == approx(
            (math.sqrt(mse), 1 - mse / held_out_pdf.work_time.var(ddof=0))
        )


@pytest.mark.parametrize(
    "settings",
    [
        LinearSettings(0.05),
        ForestSettings(n_trees=110),
        BoostingSettings(n_trees=10, learning_rate=0.5, max_depth=3),
    ],
)
def test_each_model_type_beats_baseline_and_round_trips(
    spark, data, tmp_path, settings
):
    model = fit(data, settings)
    actual = to_pandas(data.test).sort_values("job_id").work_time
    assert (actual - predict(model, data.test)).pow(2).mean() < 0.8 * actual.var()

    save_model(model, data, str(tmp_path))
    edge_cases_df = spark.createDataFrame(
        [(-3, None, 1, "a", 2), (-2, 1e9, -7, "new", 5), (-1, 0.0, 0, None, None)],
        "job_id long, size double, depth long, kind string, month long",
    )
    df = edge_cases_df.unionByName(data.test.select(edge_cases_df.columns))
    before_save = predict(model, df)
    after_load = predict(load_model(spark, str(tmp_path)), df)
    np.testing.assert_array_equal(after_load, before_save)
    assert np.isnan(before_save[0]) and np.isfinite(before_save[1:]).all()


def test_loaded_model_remains_usable_after_saved_model_is_overwritten(
    spark, data, tmp_path
):
    old_model = fit(data, ForestSettings(n_trees=2))
    new_model = fit(data, LinearSettings())
    save_model(old_model, data, str(tmp_path))
    loaded_model = load_model(spark, str(tmp_path))
    save_model(new_model, data, str(tmp_path))
    assert list(predict(loaded_model, data.test)) == list(predict(old_model, data.test))
    assert list(predict(load_model(spark, str(tmp_path)), data.test)) == list(
        predict(new_model, data.test)
    )


@pytest.mark.parametrize("penalty", [0.0, 0.2])
def test_high_dimensional_encoding_preserves_scaling_and_minimum_norm_solution(
    spark, penalty
):
    rng, n = np.random.default_rng(8), 600
    tags = {f"tag_{i}": rng.integers(2_000, size=n) for i in range(4)}
    table = pd.DataFrame(
        {
            "job_id": range(n),
            "size": rng.normal(size=n),
            "kind": rng.integers(3, size=n),
        }
        | tags
    )
    table["work_time"] = table["size"] + table.kind + rng.normal(0, 0.3, n)
    features = FeatureSet(("size",), ("kind", *tags))
    data = TrainingData.of(with_split(spark.createDataFrame(pa.table(table))), features)
    assert data.encoding.width > 2048

    pdf = brute_force.with_split(table)
    scaled = brute_force.scaled_features(pdf, features.numeric, features.categorical)
    hours = pdf.work_time
    if penalty:
        # Check the lasso's KKT optimality conditions, since a naive descent solver is too slow with this many features.
        model = fit(data, LinearSettings(penalty))
        x = scaled[~pdf.is_test].to_numpy()
        neg_gradient = x.T @ (hours[~pdf.is_test] - predict(model, data.train)) / len(x)
        assert np.abs(neg_gradient).max() < penalty + 1e-9 and model.weights.any()
        assert neg_gradient[model.weights != 0] == approx(
            penalty * np.sign(model.weights[model.weights != 0])
        )
        return
    expected = brute_force.fit_linear(scaled, hours, ~pdf.is_test)[1]
    assert predict(fit(data, LinearSettings()), data.rows) == approx(
        expected.to_numpy(), abs=1e-7
    )
    for fold, metrics in index_by_key(
        cross_validate(data, [LinearSettings()]), "fold_no"
    ).items():
        predicted = brute_force.fit_linear(
            scaled, hours, ~pdf.is_test & (pdf.fold != fold)
        )[1]
        assert metrics.rmse == approx(
            brute_force.rmse(hours, predicted, ~pdf.is_test & (pdf.fold == fold)),
            abs=1e-7,
        )


def test_crossed_effects_raises_on_non_convergence(spark):
    df = spark.createDataFrame(
        [(1, 1, 1, math.nan), (1, 2, 1, 1.0)], "kind int, a int, b int, x double"
    )
    with pytest.raises(ArithmeticError, match="stopped converging"):
        effects.crossed_effects(df, "kind", "a", "b", col("x"), 1.0)


def test_any_mllib_regressor_can_be_cross_validated(data):
    metrics_pdf = to_pandas(
        cross_validate(
            data.refolded(2), [LinearSettings(), LinearRegression(regParam=1e-9)]
        )
    )
    builtin_rmse, mllib_rmse = metrics_pdf.pivot(
        index="candidate_no", columns="fold_no", values="rmse"
    ).to_numpy()
    assert mllib_rmse == approx(builtin_rmse, rel=1e-5)


def test_lasso_shrinks_by_penalty_and_splits_weight_across_collinear_features(spark):
    x = [1.0, 2.0, 3.0, 4.0]
    columns = {
        "x": x,
        "twin": [-7 * value for value in x],
        "constant": [0.1] * 4,
        "work_time": [2.0, 4.0, 6.0, 8.0],
    }
    univariate_model = fit(
        make_training_data(spark, FeatureSet(("x",)), **columns), LinearSettings(0.1)
    )
    assert univariate_model.coefficients == approx([math.sqrt(5) - 0.1])
    collinear_model = fit(
        make_training_data(spark, FeatureSet(("x", "twin", "constant")), **columns),
        LinearSettings(0.1),
    )
    assert collinear_model.coefficients == approx(
        np.array([1, -1, 0]) * univariate_model.coefficients / 2, abs=1e-12
    )


def test_linear_fit_is_numerically_stable_with_large_feature_offset(spark):
    x = np.arange(50.0)
    data = make_training_data(spark, FeatureSet(("x",)), x=x + 1e10, work_time=3 * x)
    assert fit(data, LinearSettings()).weights == approx([3], rel=1e-6)


@pytest.mark.parametrize(
    "settings",
    [LinearSettings(0.1), ForestSettings(n_trees=2), BoostingSettings(n_trees=2)],
)
def test_predicts_label_of_single_training_row_and_null_for_empty_training_set(
    data, settings
):
    train_row = data.train.first()
    for df, expected in (
        (data.rows.where(col("job_id") == train_row.job_id), train_row.work_time),
        (data.test, None),
    ):
        subset_data = TrainingData.of(df, FEATURES)
        expected_df = data.rows.withColumn("predicted", lit(expected).cast("double"))
        assert_same_rows(
            fit(subset_data, settings).transform(data.rows, "predicted"), expected_df
        )
        assert cross_validate(subset_data, [settings]).isEmpty()
