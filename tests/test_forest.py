"""Tests for random forests: parity with MLlib trees, and code paths reached only by large inputs."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, size
from pytest import approx

from fieldclock.models import bins, forest
from fieldclock.models.data import TrainingData
from fieldclock.models.settings import ForestSettings
from fieldclock.models.splits import Slots, SplitRule
from fieldclock.models.training import (
    cross_validate,
    fit,
    clear_fit_cache,
    load_model,
    save_model,
)
from fieldclock.operators.encoding import FeatureSet
from fieldclock.sources.workspace import scratch_scope
from tests import brute_force
from tests.support import session_settings
from tests.test_models import make_training_data, predict


@pytest.fixture(scope="module")
def data(spark) -> TrainingData:
    rng, n = np.random.default_rng(11), 3000
    x = rng.lognormal(size=n)
    kind = rng.choice(["a", "b", "c", None], n)
    site = rng.integers(300, size=n) ** 2 // 300
    hours = np.log(x) + 2 * (kind == "a") + 3 * (site == 0) + rng.normal(size=n)
    return make_training_data(
        spark,
        FeatureSet(("x",), ("kind", "site")),
        x=x,
        kind=kind,
        site=site,
        work_time=hours,
    )


def test_forest_without_bootstrap_matches_mllib_decision_tree(data, monkeypatch):
    monkeypatch.setattr(forest, "CELLS_PER_BRANCH", 1000)
    model = fit(
        data, ForestSettings(n_trees=2, bootstrap=False, max_depth=9, min_leaf=20)
    )
    mllib_model = fit(
        data,
        DecisionTreeRegressor(maxDepth=9, minInstancesPerNode=20, maxBins=128, seed=42),
    )
    np.testing.assert_allclose(
        predict(model, data.rows), predict(mllib_model, data.rows), rtol=0, atol=1e-10
    )
    assert model.importances() == approx(mllib_model.importances())


def test_subtree_sorts_each_column_once_regardless_of_depth(monkeypatch):
    rng = np.random.default_rng(2)
    n = 400
    sort_calls = []
    x = rng.integers(30, size=n)
    kind = rng.integers(4, size=n)
    weights = rng.integers(1, 4, size=n)
    labels = rng.integers(2**40, size=n)
    cells = np.column_stack([x, 30 + kind])
    slots = Slots(
        np.repeat([0, 1], [30, 4]), np.r_[[0] * 30, 1:5], np.r_[[0] * 30, 30:34]
    )
    rule = SplitRule(slots, n_features=5, n_drawn=5, max_depth=30, min_leaf=3, seed=0)
    root = np.zeros(n, np.int64)
    with monkeypatch.context() as patch:
        for sort in (np.sort, np.argsort, np.unique):
            patch.setattr(
                np,
                sort.__name__,
                lambda *args, sort=sort, **kwargs: sort_calls.append(sort)
                or sort(*args, **kwargs),
            )
        levels = list(rule.grow(np.array([1]), root, cells, weights, weights * labels))
    assert len(sort_calls) == 2 and len(levels) > 10

    _, splits, _, means = map(np.concatenate, zip(*levels, strict=True))
    feature_matrix = np.column_stack([x, np.eye(4)[kind]]).repeat(weights, axis=0)
    expected = brute_force.tree_predictions(
        feature_matrix, labels.repeat(weights) / 2**40, 30, 6, 3
    )
    assert means[slots.descend(splits, root, cells)].repeat(
        weights
    ) / 2**40 == approx(expected)


def test_nodes_are_stored_in_rows_of_bounded_size(data):
    model = fit(data, ForestSettings(n_trees=100))
    n_nodes, max_bundle_size = model.bundles.agg(
        F.sum(size("splits")), F.max(size("splits"))
    ).first()
    assert len(model.trunks) == 100
    assert (
        max_bundle_size
        < 2 * (forest.CELLS_PER_BUNDLE + forest.CELLS_PER_BRANCH)
        < n_nodes
    )


@pytest.mark.parametrize(("max_features", "max_depth"), [("all", None), ("sqrt", 4)])
def test_forest_is_independent_of_partitioning(
    spark, data, monkeypatch, tmp_path, max_features, max_depth
):
    settings = ForestSettings(n_trees=7, max_features=max_features, max_depth=max_depth)
    baseline_model = fit(data, settings)
    expected = predict(baseline_model, data.rows)
    clear_fit_cache()
    limits = {
        "ROWS_PER_SHARD": 800,
        "CELLS_PER_BRANCH": 600,
        "CELLS_PER_BUNDLE": 900,
        "CELLS_PER_TILE": 1100,
    }
    for name, limit in (
        limits | {"BUNDLES_PER_TASK": 5, "_DRAWS_AT_ONCE": 1000}
    ).items():
        monkeypatch.setattr(forest, name, limit)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}
    ):
        partitioned_model = fit(data, settings)
        save_model(partitioned_model, data, str(tmp_path))
        assert list(predict(load_model(spark, str(tmp_path)), data.rows)) == list(
            expected
        )
    assert len(partitioned_model.trunks) > len(baseline_model.trunks)
    assert partitioned_model.importances() == approx(baseline_model.importances())


def test_cross_validation_reuses_bins_and_shards_across_candidates(data, monkeypatch):
    base_settings = ForestSettings(n_trees=2, max_depth=2, n_bins=8)
    candidates = [
        base_settings,
        replace(base_settings, n_trees=3),
        replace(base_settings, n_bins=4),
        replace(base_settings, max_depth=4),
    ]
    monkeypatch.setattr(bins, "with_rank", rank_spy := Mock(wraps=bins.with_rank))
    monkeypatch.setattr(forest, "_shards", shards_spy := Mock(wraps=forest._shards))
    shared_results = (
        cross_validate(data.refolded(2), candidates)
        .filter("candidate_no > 2")
        .collect()
    )
    assert rank_spy.call_count == shards_spy.call_count == 2 * 2

    clear_fit_cache()
    unshared_results = cross_validate(data.refolded(2), candidates[2:]).collect()
    assert [row.rmse for row in sorted(shared_results)] == approx(
        [row.rmse for row in sorted(unshared_results)], rel=1e-12
    )


def test_scoring_traverses_each_trunk_once_per_cell(spark, monkeypatch):
    x = np.arange(100.0)
    data = make_training_data(spark, FeatureSet(("x",)), x=x, work_time=x)
    for name in ("CELLS_PER_BRANCH", "CELLS_PER_BUNDLE"):
        monkeypatch.setattr(forest, name, 25)
    model = fit(data, ForestSettings(n_trees=3, bootstrap=False))
    original_descend = Slots.descend
    trunk_splits = model.trunks.split.to_numpy()
    traversal_count = spark.sparkContext.accumulator(0)

    def counting_descend(slots, splits, node, cells):
        traversal_count.add(len(node) * np.array_equal(splits, trunk_splits))
        return original_descend(slots, splits, node, cells)

    monkeypatch.setattr(Slots, "descend", counting_descend)
    assert predict(model, data.rows) == approx(x)
    assert model.bundles.count() == 12 and traversal_count.value == 3 * len(x)


def test_bootstrap_samples_duplicate_rows_independently(spark):
    data = make_training_data(
        spark, FeatureSet((), ("kind",)), kind="a", work_time=[0.0, 2.0] * 200
    )
    data_with_duplicates = replace(
        data, rows=data.rows.withColumn("job_id", lit(None).cast("long"))
    )
    model = fit(data_with_duplicates, ForestSettings(n_trees=2000))
    means = (
        model.bundles.select(explode("leaves")).toArrow()["col"].to_numpy() * model.unit
        + model.offset
    )
    assert (
        len(means) == 2000
        and means.mean() == approx(1, abs=0.005)
        and means.std() == approx(1 / 20, rel=0.1)
    )


def test_forest_is_usable_after_scratch_scope_exits(spark, data):
    with scratch_scope(spark):
        model = fit(data, ForestSettings(n_trees=2, max_depth=1))
    assert np.isfinite(predict(model, data.rows)).all()
    assert model.transform(data.rows.limit(0), "predicted").isEmpty()


def test_mllib_forest_save_load_round_trip(spark, data, tmp_path):
    model = replace(
        fit(data, RandomForestRegressor(numTrees=2, maxDepth=2)),
        offset=1.0,
        limits=(0.0, 2.0),
    )
    save_model(model, data, str(tmp_path))
    assert list(predict(load_model(spark, str(tmp_path)), data.rows)) == list(
        predict(model, data.rows)
    )
