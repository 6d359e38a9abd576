"""Bin features and aggregate labels into the sufficient statistics for tree training."""

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import replace

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    explode,
    lit,
    size,
    stddev_pop,
)

from fieldclock.models.data import TrainingData
from fieldclock.models.settings import TreeSettings
from fieldclock.operators.encoding import Encoding
from fieldclock.operators.ordering import with_rank
from fieldclock.sources.workspace import materialize_lookup, materialize

# Keep tasks small: training runs thousands of sequential passes, and each waits for its slowest task.
WEIGHTED_PER_TASK = 20_000


def split_points(
    data: TrainingData, feature: str, settings: TreeSettings
) -> list[float]:
    """Return MLlib's candidate split thresholds for a numeric feature on the full training set.

    MLlib exposes thresholds only through fitted trees. A tree fitted to predict the feature's own rank uses them all.
    """

    def compute_thresholds() -> list[float]:
        distinct_values = data.train.select(lit(0).alias("_all"), feature).distinct()
        ranks = with_rank(distinct_values, ["_all"], [feature], is_summary=True)
        ranks = ranks.select(feature, col("rank_no").alias("_rank"))
        ranked_df = Encoding([feature], {}).with_vector(
            data.train.join(materialize_lookup(ranks), feature)
        )
        tree = DecisionTreeRegressor(
            maxDepth=30, maxBins=settings.n_bins, seed=settings.seed
        )
        debug_string = tree.fit(data.as_examples(ranked_df, "_rank")).toDebugString
        return sorted(map(float, re.findall(r"<= (\S+)\)", debug_string)))

    return data.summary(
        f"split points of {feature}, {settings.n_bins} bins, seed {settings.seed}",
        compute_thresholds,
    )


def bin_column(feature: str) -> str:
    return f"_{feature}_bin"


def with_bins(rows: DataFrame, cuts: Mapping[str, Sequence[float]]) -> DataFrame:
    """Add a :func:`bin_column` for each feature in ``cuts``, holding the number of thresholds below its value."""
    for name in cuts:
        column = bin_column(name)
        if cuts[name]:
            # Trees send a value equal to the threshold left, but Bucketizer sends it right, so shift the edges up.
            edges = [-math.inf, *np.nextafter(cuts[name], math.inf), math.inf]
            bucketizer = Bucketizer(
                splits=edges, inputCol="_value", outputCol=column, handleInvalid="keep"
            )
            rows = bucketizer.transform(
                rows.withColumn("_value", col(name).cast("double"))
            ).drop("_value")
            rows = rows.withMetadata(column, {"ml_attr": {"type": "numeric"}})
        else:
            rows = rows.withColumn(column, lit(0.0))
    return rows


def with_binned_vector(
    rows: DataFrame, encoding: Encoding, cuts: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Add a ``features`` vector, replacing each feature in ``cuts`` with its bin index."""
    bin_columns = {name: bin_column(name) for name in cuts}
    binned_encoding = replace(
        encoding, numeric=[bin_columns.get(name, name) for name in encoding.numeric]
    )
    return binned_encoding.with_vector(with_bins(rows, cuts)).drop(
        *bin_columns.values()
    )


def weighted_examples(
    data: TrainingData, cuts: Mapping[str, Sequence[float]]
) -> tuple[DataFrame, int]:
    """Return at most two weighted examples per distinct binned feature vector, and the total example count.

    Their labels are one standard deviation below and above the group mean, and their ``weight`` values sum to the
    group's row count. This preserves the count, sum and sum of squares, the sufficient statistics for squared loss.
    """
    binned_df = data.as_examples(
        with_binned_vector(data.train, data.encoding, cuts), data.label
    )
    mean = avg("label")
    stddev = stddev_pop("label")
    grouped_df = binned_df.groupBy("features").agg(
        count("*").alias("n"),
        array_distinct(array(mean - stddev, mean + stddev)).alias("labels"),
    )
    weight = col("n") / size("labels")
    examples = materialize(
        grouped_df.select(
            "features", explode("labels").alias("label"), weight.alias("weight")
        )
    )
    n_examples = examples.count()
    n_partitions = math.ceil(n_examples / WEIGHTED_PER_TASK)
    return (
        examples.repartition(n_partitions, "features").sortWithinPartitions(
            "features", "label"
        ),
        n_examples,
    )
