"""Datasets for model training and evaluation."""

import math
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from threading import Lock

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, to_json, when, xxhash64

from fieldclock.functions import sampling, stats
from fieldclock.operators.encoding import Encoding, FeatureSet
from fieldclock.operators.moments import Moments, collect_moments, merge_moments

EXAMPLES_PER_TASK = 100_000


def with_split(
    rows: DataFrame,
    test_share: float = sampling.TEST_FRACTION,
    n_folds: int = sampling.N_FOLDS,
) -> DataFrame:
    """Add ``split_name`` and ``fold_no`` columns. ``fold_no`` is null for test rows."""
    split_df = rows.withColumn(
        "split_name", sampling.split_name(col("job_id"), test_share)
    )
    return split_df.withColumn("fold_no", training_fold(n_folds))


def training_fold(n_folds: int) -> Column:
    return when(sampling.is_train(), sampling.fold_number(col("job_id"), n_folds))


@dataclass(frozen=True, eq=False)
class TrainingData:
    """Rows from :func:`with_split` and their feature encoding. The label and numeric features must be non-null.

    The rows are read several times and should be materialized. Summaries are computed lazily, cached,
    and shared across models and threads.
    """

    rows: DataFrame
    encoding: Encoding
    label: str = "work_time"
    _summaries: dict = field(default_factory=dict, init=False, repr=False)
    _locks: dict = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def of(
        cls, rows: DataFrame, features: FeatureSet, label: str = "work_time"
    ) -> "TrainingData":
        return cls(rows, Encoding.learn(rows, features), label)

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(sampling.is_train())

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(sampling.is_test())

    def refolded(self, n_folds: int) -> "TrainingData":
        return replace(
            self, rows=self.rows.withColumn("fold_no", training_fold(n_folds))
        )

    def without_fold(self, fold: int) -> "TrainingData":
        """Return the training data excluding ``fold``, cached so that models fitted on it share its summaries."""
        remaining_df = self.rows.filter(col("fold_no") != fold)
        return self.summary(
            f"without fold {fold}", lambda: replace(self, rows=remaining_df)
        )

    def summary(self, name: str, compute: Callable[[], object]):
        """Return the cached value for ``name``, calling ``compute`` only on first access."""
        with self._locks.setdefault(name, Lock()):
            if name not in self._summaries:
                self._summaries[name] = compute()
        return self._summaries[name]

    def fold_sizes(self) -> dict[int, int]:
        """Return the number of training rows in each non-empty fold."""
        return self.summary(
            "fold_sizes",
            lambda: dict(sorted(self.train.groupBy("fold_no").count().collect())),
        )

    def moments(self) -> dict[int | None, Moments]:
        """Return the moments keyed by fold, with the test set under the key None."""
        return self.summary(
            "moments",
            lambda: collect_moments(self.rows, self.encoding, self.label, "fold_no"),
        )

    def train_moments(self, without_fold: int | None = None) -> Moments | None:
        folds = sorted(self.moments().keys() - {None, without_fold})
        return merge_moments(self.moments()[fold] for fold in folds)

    def label_summary(self) -> Row:
        """Return the training labels' ``n``, ``mean``, ``low`` and ``high``, and a training data ``checksum``."""
        label = col(self.label).cast("double")
        row_json = to_json(
            struct("job_id", self.label, *self.encoding.numeric, *self.encoding.levels)
        )
        aggregations = {
            "n": count("*"),
            # Round to single precision so that summation order does not affect the model.
            "mean": stats.mean(label).cast("float"),
            "low": F.min(label),
            "high": F.max(label),
            "checksum": F.sum(xxhash64(row_json).cast("decimal(20)")),
        }
        return self.summary(
            "labels",
            self.train.agg(
                *(expr.alias(name) for name, expr in aggregations.items())
            ).first,
        )

    def identity(self) -> tuple:
        """Return a key that is equal for identical training rows and features within one Spark application."""
        return self.spark, repr(self.encoding), self.label_summary()

    def examples(self) -> DataFrame:
        """Return the training rows as MLlib ``features`` and ``label`` columns."""
        return self.as_examples(self.encoding.with_vector(self.train), self.label)

    def as_examples(self, features_df: DataFrame, label: str) -> DataFrame:
        """Like :meth:`examples`, but for training rows with a custom ``features`` vector and label column.

        MLlib samples by row position, so partition and sort by job ID to be independent of the storage layout.
        """
        n_partitions = math.ceil(self.label_summary().n / EXAMPLES_PER_TASK)
        sorted_df = features_df.repartition(
            n_partitions, "job_id"
        ).sortWithinPartitions("job_id")
        return sorted_df.select("features", col(label).cast("double").alias("label"))
