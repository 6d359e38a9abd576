"""Per-group statistics and outlier trimming.

Group keys have low cardinality and heavy skew, so windows are never applied to the raw rows. Durations are
recorded in quarter hours or whole minutes, so one scan aggregates the rows into per-group value counts, and
all later passes read only those counts.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sqrt, try_divide, when

from fieldclock.domain import TRIM_WIDTH
from fieldclock.functions import stats
from fieldclock.sources.workspace import compute_summary, materialize_lookup

# Keeps the bounds inclusive despite floating-point error in the standard deviation.
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-11


def within_deviations(value: Column, mean: Column, std: Column, width: float) -> Column:
    """Return whether ``value`` is at most ``width`` standard deviations from the mean."""
    return F.abs(value - mean) <= std * (width * _ROUNDING_TOLERANCE_FACTOR)


def group_stats(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the ``mean`` and sample ``std`` of each group, ignoring rows with a null key or value."""
    groups = df.dropna(subset=[*keys, value_col]).groupBy(*keys)
    return groups.agg(
        stats.mean(col(value_col)).alias("mean"),
        stats.sample_std(col(value_col)).alias("std"),
    )


@dataclass(frozen=True)
class ValueTally:
    """Frequency table: ``counts`` holds ``n_rows`` per group and distinct ``value``, and may be arbitrarily large."""

    counts: DataFrame
    keys: Sequence[str]
    value: str
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], value_col: str) -> "ValueTally":
        """Count rows per group and value, ignoring rows with a null key or value."""
        counts = (
            df.dropna(subset=[*keys, value_col])
            .groupBy(*keys, value_col)
            .agg(count("*").alias("n_rows"))
        )
        return cls.from_counts(counts, keys, value_col)

    @classmethod
    def from_counts(
        cls, counts: DataFrame, keys: Sequence[str], value_col: str
    ) -> "ValueTally":
        """Materialize ``counts`` and record whether the result is small."""
        counts, is_small = compute_summary(counts)
        return cls(counts, keys, value_col, is_small)

    def with_stats(self) -> DataFrame:
        """Return the counts with each group's ``n``, ``mean``, sample ``std``, ``low`` and ``high`` added."""
        x = col(self.value).cast("double")
        weight = col("n_rows")
        low = col("low")
        totals = self._attach(
            self.counts,
            n=F.sum(weight),
            total=F.sum(weight * x),
            low=F.min(x),
            high=F.max(x),
        )
        mean = when(low < col("high"), col("total") / col("n")).otherwise(low)
        moments = self._attach(
            totals.withColumn("mean", mean),
            squares=F.sum(weight * (x - col("mean")) ** 2),
        )
        return moments.withColumn(
            "std", sqrt(try_divide("squares", col("n") - 1))
        ).drop("total", "squares")

    def describe(self, *extra_cols: str) -> DataFrame:
        """Return one row per group with ``extra_cols`` and the statistics from :meth:`with_stats`."""
        min_value_rows = self.with_stats().filter(col(self.value) == col("low"))
        return min_value_rows.select(
            *self.keys, *extra_cols, "n", "mean", "std", "low", "high"
        )

    def is_within(self, width: float) -> Column:
        """Return whether a :meth:`with_stats` row is within ``width`` standard deviations of its group mean."""
        return within_deviations(col(self.value), col("mean"), col("std"), width)

    def _attach(self, counts: DataFrame, **aggregates: Column) -> DataFrame:
        if self.is_small:
            group_window = Window.partitionBy(*self.keys)
            return counts.withColumns(
                {
                    name: aggregate.over(group_window)
                    for name, aggregate in aggregates.items()
                }
            )
        by_group = counts.groupBy(*self.keys).agg(
            *[aggregate.alias(name) for name, aggregate in aggregates.items()]
        )
        return counts.join(materialize_lookup(by_group), list(self.keys))


def trimmed_stats(
    df: DataFrame, keys: Sequence[str], value_col: str, width: float = TRIM_WIDTH
) -> DataFrame:
    """Compute group statistics after one outlier trim, plus ``n_before``, ``mean_before`` and ``std_before``.

    Single-row groups are dropped because their sample standard deviation is undefined.
    """
    tally = ValueTally.of(df, keys, value_col)
    renames = {name: f"{name}_before" for name in ("n", "mean", "std")}
    inliers = (
        tally.with_stats()
        .filter(tally.is_within(width))
        .withColumnsRenamed(renames)
        .drop("low", "high")
    )
    return replace(tally, counts=inliers).describe(*renames.values())


def trim_outliers(
    df: DataFrame, keys: Sequence[str], value_col: str, width: float = TRIM_WIDTH
) -> DataFrame:
    """Trim outliers once per group and add the post-trim ``<value_col>_std`` and ``<value_col>_mean``."""
    inlier_stats = trimmed_stats(df, keys, value_col, width).select(
        *keys,
        col("std").alias(f"{value_col}_std"),
        col("mean").alias(f"{value_col}_mean"),
        col("low").alias("_low"),
        col("high").alias("_high"),
    )
    return (
        df.join(materialize_lookup(inlier_stats), list(keys))
        .filter(col(value_col).between(col("_low"), col("_high")))
        .drop("_low", "_high")
    )


def trim_until_stable(
    df: DataFrame, keys: Sequence[str], value_col: str, width: float = TRIM_WIDTH
) -> DataFrame:
    """Trim outliers until convergence and return the final group statistics with ``n_before`` and ``n_trims``."""
    if width < 1:
        raise ValueError(
            "A repeated trim narrower than one deviation would remove every value."
        )
    tally = ValueTally.of(df, keys, value_col)
    columns, n = tally.counts.columns, col("n")
    stats_df = (
        tally.with_stats().filter(n > 1).withColumns({"n_before": n, "n_trims": lit(0)})
    )
    while not stats_df.filter(~tally.is_within(width)).isEmpty():
        inliers = stats_df.filter(tally.is_within(width)).select(
            *columns, "n_before", "n_trims", n.alias("n_previous")
        )
        was_trimmed = (n < col("n_previous")).cast("int")
        stats_df = ValueTally.from_counts(inliers, keys, value_col).with_stats()
        stats_df = stats_df.withColumn("n_trims", col("n_trims") + was_trimmed)
    min_value_rows = stats_df.filter(col(value_col) == col("low"))
    return min_value_rows.select(
        *keys, "n_before", "n_trims", "n", "mean", "std", "low", "high"
    )
