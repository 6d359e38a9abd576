"""Gradient-boosted trees and other MLlib regressors, fitted on the full training set."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit, when

from fieldclock.models.bins import split_points, weighted_examples, with_binned_vector
from fieldclock.models.data import TrainingData
from fieldclock.models.settings import BoostingSettings, TreeSettings
from fieldclock.operators.encoding import Encoding
from fieldclock.session import map_concurrently
from fieldclock.sources.workspace import scratch_scope, shared_folder

# Memory budget for split histograms per pass. Kept low because a dozen models may share an executor.
HISTOGRAM_MB = 16


@dataclass(frozen=True)
class MllibModel:
    """A weighted sum of fitted MLlib regressors plus ``offset``, clipped to ``limits`` if set.

    Features listed in ``cuts`` are passed to the regressors as bin indices.
    """

    spark: SparkSession
    encoding: Encoding
    parts: Sequence[PipelineModel]
    weights: Sequence[float] = (1.0,)
    offset: float = 0.0
    limits: Sequence[float] | None = None
    cuts: Mapping[str, Sequence[float]] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, data: TrainingData, settings: BoostingSettings | Estimator
    ) -> "MllibModel":
        """Fit gradient-boosted trees or a custom estimator, which must use MLlib's default column names."""
        if isinstance(settings, BoostingSettings):
            return cls._fit_boosting(data, settings)
        return cls(data.spark, data.encoding, [_train(data.examples(), settings)])

    @classmethod
    def _fit_boosting(
        cls, data: TrainingData, settings: BoostingSettings
    ) -> "MllibModel":
        """Fit on identically binned rows aggregated into weighted examples, since each tree level costs a full pass."""
        params = _tree_params(settings)
        min_leaf_fraction = (
            params.pop("minInstancesPerNode") - 0.5
        ) / data.label_summary().n
        params |= (
            {"minWeightFractionPerNode": min_leaf_fraction}
            if min_leaf_fraction < 0.5
            else {"maxDepth": 0}
        )
        # Halve the learning rate because MLlib fits each tree to twice the residual.
        gbt = GBTRegressor(
            maxIter=settings.n_trees,
            stepSize=settings.learning_rate / 2,
            weightCol="weight",
            **params,
        )
        with scratch_scope(data.spark):
            cuts = {
                name: split_points(data, name, settings)
                for name in data.encoding.numeric
            }
            examples, n_examples = weighted_examples(data, cuts)
            # MLlib finds splits from a sample of maxBins**2 examples; size it so that no bin is merged or missed.
            gbt.setMaxBins(1 + max([math.isqrt(n_examples), *map(len, cuts.values())]))
            return cls(data.spark, data.encoding, [_train(examples, gbt)], cuts=cuts)

    def transform(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction column, which is null if any numeric feature is null."""
        scored = with_binned_vector(rows, self.encoding, self.cuts)
        prediction_cols = [f"_part_{index}" for index in range(len(self.parts))]
        for submodel, name in zip(self.parts, prediction_cols, strict=True):
            scored = submodel.transform(scored).withColumnRenamed("prediction", name)
        terms = [
            weight * col(name)
            for weight, name in zip(self.weights, prediction_cols, strict=True)
        ]
        prediction = sum(terms, lit(self.offset))
        if self.limits:
            prediction = least(
                greatest(prediction, lit(self.limits[0])), lit(self.limits[1])
            )
        for name in self.encoding.numeric:
            prediction = when(col(name).isNotNull(), prediction)
        return scored.withColumn(output_col, prediction).drop(
            "features", *prediction_cols
        )

    def importances(self) -> np.ndarray:
        """Return normalized impurity-based feature importances, averaged over the trees."""
        submodel_importances = [
            submodel.stages[-1].featureImportances.toArray() for submodel in self.parts
        ]
        importances = self.weights @ np.reshape(
            submodel_importances, (-1, self.encoding.width)
        )
        return importances / (importances.sum() or 1)

    def save(self, path: str) -> dict:
        def save_submodel(index: int) -> None:
            self.parts[index].write().session(self.spark).save(f"{path}/{index}")

        map_concurrently(self.spark, save_submodel, range(len(self.parts)))
        return {
            "weights": self.weights,
            "offset": self.offset,
            "limits": self.limits,
            "cuts": self.cuts,
        }

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, encoding: Encoding, details: dict
    ) -> "MllibModel":
        def load_submodel(index: int) -> PipelineModel:
            return PipelineModel.read().session(spark).load(f"{path}/{index}")

        return cls(
            spark,
            encoding,
            map_concurrently(spark, load_submodel, range(len(details["weights"]))),
            **details,
        )


def _tree_params(settings: TreeSettings) -> dict:
    return {
        "featureSubsetStrategy": settings.max_features,
        "maxDepth": settings.depth_limit,
        "minInstancesPerNode": settings.least_leaf,
        "maxBins": settings.n_bins,
        "maxMemoryInMB": HISTOGRAM_MB,
        "seed": settings.seed,
    }


def _train(examples: DataFrame, estimator: Estimator) -> PipelineModel:
    """Fit ``estimator`` with a checkpoint directory set, which MLlib needs to truncate long boosting lineages."""
    sc = examples.sparkSession.sparkContext
    checkpoint_dir = shared_folder(examples.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return Pipeline(stages=[estimator]).fit(examples)
