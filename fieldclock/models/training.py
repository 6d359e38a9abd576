"""Fit, cross-validate, save and load any supported model type."""

from collections.abc import Mapping, Sequence
from contextvars import Context
from dataclasses import asdict, dataclass
from typing import get_args

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fieldclock.functions import sampling, stats
from fieldclock.models.data import TrainingData
from fieldclock.models.forest import ForestModel
from fieldclock.models.linear import LinearModel
from fieldclock.models.mllib import MllibModel
from fieldclock.models.recall import LRUCache
from fieldclock.models.settings import (
    ForestSettings,
    LinearSettings,
    Settings,
    TreeSettings,
)
from fieldclock.operators.encoding import Encoding
from fieldclock.session import map_concurrently
from fieldclock.sources.tables import create_local_dataframe, read_json, write_json
from fieldclock.sources.versions import committed_versions, new_version
from fieldclock.sources.workspace import scratch_scope

_ERROR_SCHEMA = "candidate_no int, fold_no int, rmse double, r2 double"

# Tree models are large, so cache only enough for two cohorts. Fold metrics are just two numbers per entry.
_FITTED_TREES = LRUCache(4)
_TREE_FOLD_ERRORS = LRUCache(10_000)


@dataclass(frozen=True)
class UntrainedModel:
    """Placeholder model for an empty training set. Always predicts null."""

    encoding: Encoding

    def transform(self, rows: DataFrame, output_col: str) -> DataFrame:
        return rows.withColumn(output_col, lit(None).cast("double"))

    def save(self, path: str) -> dict:
        return {}

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, encoding: Encoding, details: dict
    ) -> "UntrainedModel":
        return cls(encoding)


Model = LinearModel | ForestModel | MllibModel | UntrainedModel


def fit(data: TrainingData, settings: Settings | Estimator) -> Model:
    """Fit a built-in model or any MLlib regressor on the training set.

    Call ``transform`` on the result to add predictions. Recently fitted tree models are cached within the application,
    keyed by training data and settings.
    """
    if isinstance(settings, LinearSettings):
        moments = data.train_moments()
        return (
            LinearModel.solve(data.encoding, moments, settings.penalty)
            if moments
            else UntrainedModel(data.encoding)
        )
    if not data.label_summary().n:
        return UntrainedModel(data.encoding)
    if isinstance(settings, TreeSettings):
        # Fit in a fresh context: a cached forest's tables must outlive the caller's scratch scope.
        return _FITTED_TREES.get(
            (data.identity(), settings),
            lambda: Context().run(_fit_on_rows, data, settings),
        )
    return _fit_on_rows(data, settings)


def clear_fit_cache() -> None:
    """Clear the tree models and fold metrics cached by :func:`fit` and :func:`cross_validate`."""
    _FITTED_TREES.clear()
    _TREE_FOLD_ERRORS.clear()


def fit_and_score(
    data: TrainingData, settings: Mapping[str, Settings], df: DataFrame
) -> tuple[dict[str, Model], DataFrame]:
    """Fit the named models concurrently and return them along with ``df`` scored by :func:`score_all`."""
    fitted = map_concurrently(
        data.spark, lambda model_settings: fit(data, model_settings), settings.values()
    )
    models = dict(zip(settings, fitted, strict=True))
    return models, score_all(df, models)


def score_all(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add each model's predictions as ``<name>_hours``."""
    for name, model in models.items():
        df = model.transform(df, f"{name}_hours")
    return df


def cross_validate(
    data: TrainingData, candidates: Sequence[Settings | Estimator]
) -> DataFrame:
    """Return out-of-fold ``rmse`` and ``r2`` for each ``candidate_no`` (1-based) and ``fold_no``.

    Features are scaled once, on the full training set. The result is empty if there are fewer than two folds.
    """
    folds = list(data.fold_sizes())
    if len(folds) < 2:
        return create_local_dataframe(data.spark, [], _ERROR_SCHEMA)

    def evaluate(trial: tuple[int, int]) -> tuple:
        candidate_no, fold = trial
        return *trial, *_evaluate_fold(data, candidates[candidate_no - 1], fold)

    trials = [
        (candidate_no + 1, fold)
        for candidate_no in range(len(candidates))
        for fold in folds
    ]
    return create_local_dataframe(
        data.spark, map_concurrently(data.spark, evaluate, trials), _ERROR_SCHEMA
    )


def cross_validated_rmse(
    data: TrainingData, candidates: Sequence[Settings]
) -> list[float | None]:
    """Return each candidate's unweighted mean RMSE over the five folds, or None for each if any fold is empty."""
    if len(data.fold_sizes()) < sampling.N_FOLDS:
        return [None] * len(candidates)
    means = cross_validate(data, candidates).groupBy("candidate_no").avg("rmse")
    return [mean for _, mean in sorted(means.collect())]


def save_model(
    model: Model, data: TrainingData, path: str, settings: Settings | None = None
) -> None:
    """Save a model with the encoding and scaling statistics of its training data, plus ``settings`` if given.

    Weights and split points are stored in raw feature units, so the scaling statistics are not needed
    for prediction. They are saved so that those values can be interpreted in standard deviations.

    The metadata is written last and points to the artifact directory, so any existing model at ``path`` remains
    active until the new one is fully written.
    """
    version_dir = new_version(data.spark, f"{path}/parts")
    moments = data.train_moments()
    metadata = {
        "kind": type(model).__name__,
        "settings": settings and asdict(settings),
        "encoding": asdict(model.encoding),
        "scaling": moments
        and {"mean": moments.mean[:-1].tolist(), "scale": moments.scale.tolist()},
        "parts": version_dir.removeprefix(path),
        "details": model.save(version_dir),
    }
    write_json(data.spark, metadata, path, "description")


def has_model(spark: SparkSession, path: str) -> bool:
    return bool(committed_versions(spark, f"{path}/description"))


def load_model(spark: SparkSession, path: str) -> Model:
    metadata = read_json(spark, path, "description")
    model_cls = next(
        model_cls
        for model_cls in get_args(Model)
        if model_cls.__name__ == metadata["kind"]
    )
    return model_cls.load(
        spark,
        path + metadata["parts"],
        Encoding(**metadata["encoding"]),
        metadata["details"],
    )


def _fit_on_rows(
    data: TrainingData, settings: TreeSettings | Estimator
) -> ForestModel | MllibModel:
    label_stats = data.label_summary()
    if isinstance(settings, TreeSettings) and label_stats.low == label_stats.high:
        # Return a constant model: identical labels leave nothing to split, and MLlib fails on a single row.
        return MllibModel(data.spark, data.encoding, [], [], label_stats.low)
    return (ForestModel if isinstance(settings, ForestSettings) else MllibModel).fit(
        data, settings
    )


def _evaluate_fold(
    data: TrainingData, settings: Settings | Estimator, fold: int
) -> tuple[float, float | None]:
    if isinstance(settings, LinearSettings):
        scale = data.train_moments().scale
        held_out = data.moments()[fold]
        rmse = LinearModel.solve(
            data.encoding, data.train_moments(fold), settings.penalty, scale
        ).rmse(held_out)
        variance = held_out.squares[-1] / held_out.n
        return rmse, 1 - rmse**2 / variance if variance else None
    train_data = data.without_fold(fold)

    def compute_metrics() -> tuple:
        actual = col(data.label)
        predicted = col("predicted")
        with scratch_scope(data.spark):
            scored = _fit_on_rows(train_data, settings).transform(
                data.rows.filter(col("fold_no") == fold), "predicted"
            )
            return tuple(
                scored.select(
                    stats.rmse(actual, predicted), stats.r_squared(actual, predicted)
                ).first()
            )

    if isinstance(settings, TreeSettings):
        return _TREE_FOLD_ERRORS.get(
            (data.identity(), train_data.identity(), settings), compute_metrics
        )
    return compute_metrics()
