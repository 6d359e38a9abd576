"""Means and cross products of encoded features and a label, aggregated without expanding one-hot columns.

These are sufficient statistics for scaling, correlation and linear models. Moments of disjoint sets of rows
can be merged, so a single aggregation by fold covers every combination of folds.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, covar_pop, inline, struct, when

from fieldclock.functions import stats
from fieldclock.operators.encoding import Encoding
from fieldclock.sources.workspace import fetch_within

# Maximum number of indicator pairs, across all groups, to collect into a single process.
MAX_PAIRS = 4_000_000
MAX_PAIR_BYTES = 512 * 2**20


@dataclass(frozen=True)
class Moments:
    """Count, means and scatter matrix (summed products of deviations) of the features, followed by the label.

    ``mixed`` holds the scatter matrix columns at the ``numeric`` indices. The indicator block is never materialized:
    it is derived from the co-occurring ``pairs`` and their ``counts``, so memory scales with the number of pairs
    rather than quadratically with the number of features.
    """

    n: int
    mean: np.ndarray
    numeric: Sequence[int]
    mixed: np.ndarray
    pairs: np.ndarray
    counts: np.ndarray

    @classmethod
    def assemble(cls, table: pa.Table, n_features: int) -> "Moments":
        """Build the moments for ``n_features`` features from one group's rows of :func:`build_moment_table`."""
        (overall,) = table.filter(table["covariances"].is_valid()).to_pylist()
        n, size = overall["n"], n_features + 1
        numeric = [*range(len(overall["means"]) - 1), n_features]
        mean = np.zeros(size)
        mixed = np.zeros((size, len(numeric)))
        pairs = np.zeros((2, 0), np.int32)
        counts = np.zeros(0, np.int64)
        if table.num_rows > 1:
            pair_stats = table.filter(table["covariances"].is_null())
            a, b, counts = (
                pair_stats[name].to_numpy()
                for name in ("position_a", "position_b", "n")
            )
            level_means = (
                pc.list_flatten(pair_stats["means"].filter(a == b))
                .to_numpy()
                .reshape(-1, len(numeric))
            )
            mean[a[a == b]] = counts[a == b] / n
            mixed[a[a == b]] = counts[a == b, None] * (level_means - overall["means"])
            pairs = np.hstack([[a, b], [b[a != b], a[a != b]]])
            counts = np.append(counts, counts[a != b])

        mean[numeric] = overall["means"]
        index_pairs = combinations_with_replacement(range(len(numeric)), 2)
        for (i, j), covariance in zip(index_pairs, overall["covariances"], strict=True):
            mixed[numeric[i], j] = mixed[numeric[j], i] = n * covariance
        has_variance = cls(n, mean, numeric, mixed, pairs, counts).squares > 0
        return cls(
            n,
            mean,
            numeric,
            mixed * np.outer(has_variance, has_variance[numeric]),
            pairs,
            counts,
        )

    def __add__(self, other: "Moments") -> "Moments":
        n = self.n + other.n
        delta = other.mean - self.mean
        shape = (len(self.mean),) * 2
        mixed = (
            self.mixed
            + other.mixed
            + np.outer(delta, delta[self.numeric]) * (self.n * other.n / n)
        )
        flat_idx, inverse = np.unique_inverse(
            np.ravel_multi_index(np.hstack([self.pairs, other.pairs]), shape)
        )
        pairs = np.array(np.unravel_index(flat_idx, shape))
        counts = np.bincount(inverse, [*self.counts, *other.counts])
        return Moments(
            n, self.mean + delta * (other.n / n), self.numeric, mixed, pairs, counts
        )

    def scatter_times(self, vector: np.ndarray) -> np.ndarray:
        indicators = vector.copy()
        indicators[self.numeric] = 0
        uncentered_product = np.bincount(
            self.pairs[0], self.counts * indicators[self.pairs[1]], len(vector)
        )
        product = uncentered_product - self.n * self.mean * (self.mean @ indicators)
        product[self.numeric] = indicators @ self.mixed
        return product + self.mixed @ vector[self.numeric]

    @property
    def squares(self) -> np.ndarray:
        """The scatter matrix diagonal (sums of squared deviations), exactly 0 for a constant column."""
        level_counts = np.bincount(
            self.pairs[0],
            self.counts * (self.pairs[0] == self.pairs[1]),
            len(self.mean),
        )
        squares = level_counts * (1 - level_counts / self.n)
        squares[self.numeric] = self.mixed[self.numeric].diagonal()
        return squares

    @property
    def scale(self) -> np.ndarray:
        """Each feature's population standard deviation, or 1 if it is constant."""
        stddev = np.sqrt(self.squares[:-1] / self.n)
        return np.where(stddev > 0, stddev, 1.0)


def merge_moments(partial_moments: Iterable[Moments]) -> Moments | None:
    partial_moments = list(partial_moments)
    return reduce(Moments.__add__, partial_moments) if partial_moments else None


def build_moment_table(
    df: DataFrame, encoding: Encoding, label_col: str, group_col: str
) -> DataFrame:
    """Aggregate by ``group_col`` into one row of numeric statistics plus one row per co-occurring indicator pair.

    The numeric columns must not contain nulls. A constant column gets its exact mean and covariances of exactly 0.
    """
    numeric_cols = [
        F.col(name).cast("double") for name in (*encoding.numeric, label_col)
    ]
    covariances = [
        when(
            stats.has_multiple_values(a) & stats.has_multiple_values(b), covar_pop(a, b)
        ).otherwise(0.0)
        for a, b in combinations_with_replacement(numeric_cols, 2)
    ]
    overall_df = df.groupBy(group_col).agg(
        count("*").alias("n"),
        array(*map(stats.mean, numeric_cols)).alias("means"),
        array(*covariances).alias("covariances"),
    )
    return _with_indicator_pairs(overall_df, df, encoding, numeric_cols, [group_col])


def collect_moments(
    df: DataFrame, encoding: Encoding, label_col: str, group_col: str
) -> dict[object, Moments]:
    """Collect the moments for each value of ``group_col``, a low-cardinality column such as the fold."""
    table = _collect_as_arrow(build_moment_table(df, encoding, label_col, group_col))
    keys = table[group_col].combine_chunks().dictionary_encode(null_encoding="encode")
    return {
        key: Moments.assemble(
            table.filter(pc.equal(keys.indices, index)), encoding.width
        )
        for index, key in enumerate(keys.dictionary.to_pylist())
    }


def collect_uncentered_moments(
    df: DataFrame, encoding: Encoding, label_col: str
) -> Moments:
    """Collect the moments of ``df``, which must contain a row where every numeric column is 0.

    This keeps the data near the origin, where raw sums of products are numerically stable. They need a quarter
    of the aggregation state of running covariances, which keeps wide aggregates in whole-stage codegen.
    """
    names = [f"`{name}`" for name in (*encoding.numeric, label_col)]
    means = ", ".join(f"sum({name}) / count(*)" for name in names)
    covariances = ", ".join(
        f"(sum({a} * {b}) - sum({a}) * sum({b}) / count(*)) / count(*)"
        for a, b in combinations_with_replacement(names, 2)
    )
    overall_df = df.selectExpr(
        "count(*) AS n",
        f"array({means}) AS means",
        f"array({covariances}) AS covariances",
    )
    table = _collect_as_arrow(
        _with_indicator_pairs(overall_df, df, encoding, list(map(F.col, names)), [])
    )
    return Moments.assemble(table, encoding.width)


def _collect_as_arrow(moments_df: DataFrame) -> pa.Table:
    if (table := fetch_within(moments_df, MAX_PAIRS, MAX_PAIR_BYTES)) is None:
        raise ValueError(
            "Too many different pairs of levels occur together for one model; bucket the rare levels."
        )
    return table


def _with_indicator_pairs(
    overall_df: DataFrame,
    df: DataFrame,
    encoding: Encoding,
    numeric_cols: Sequence[Column],
    keys: Sequence[str],
) -> DataFrame:
    """Append to ``overall_df`` the count and the means of ``numeric_cols`` for each co-occurring indicator pair."""
    if not encoding.levels:
        return overall_df
    sum_cols = [f"sum_{i}" for i in range(len(numeric_cols))]
    pairs = [
        struct(F.col(a).alias("position_a"), F.col(b).alias("position_b"))
        for a, b in combinations_with_replacement(encoding.position_columns, 2)
    ]
    level_totals = df.groupBy(*keys, *encoding.levels).agg(
        count("*").alias("n"),
        *[
            F.sum(col).alias(name)
            for col, name in zip(numeric_cols, sum_cols, strict=True)
        ],
    )
    pair_stats = (
        encoding.with_positions(level_totals)
        .select(*keys, inline(array(*pairs)), "n", *sum_cols)
        .dropna(subset=["position_a", "position_b"])
        .groupBy(*keys, "position_a", "position_b")
        .agg(
            F.sum("n").alias("n"),
            array(*[F.sum(name) / F.sum("n") for name in sum_cols]).alias("means"),
        )
    )
    return overall_df.unionByName(pair_stats, allowMissingColumns=True)
