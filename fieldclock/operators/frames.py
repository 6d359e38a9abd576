"""DataFrame helpers for unions, joins, range filters and deduplication."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, max_by, struct

from fieldclock.sources.tables import create_local_dataframe

_N_KEY_RANGES = 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner and left joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_col: str
) -> DataFrame:
    """Inner join on ``key``, using ``salt_col`` to spread hot keys across partitions.

    There is no fixed salt factor: each ``lookup_df`` row is replicated once per distinct salt value of its key.
    """
    salted_lookup_df = df.select(key, salt_col).distinct().join(lookup_df, key)
    return df.join(salted_lookup_df, [key, salt_col])


def key_range_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a predicate from a few ranges that cover every value of the numeric ``key`` in ``keys_df``.

    Unlike a join, the predicate is pushed down to the Parquet reader. Looking up a batch of recent jobs in a
    table sorted by ID can then skip most of the historical data.
    """
    return in_ranges(key, compute_key_ranges(keys_df, key))


def compute_key_ranges(keys_df: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return the inclusive bounds of each range used by :func:`key_range_filter`."""
    low, high = keys_df.agg(F.min(key), F.max(key)).first()
    if low is None:
        return []
    range_id = floor((col(key) - float(low)) / float(high - low + 1) * _N_KEY_RANGES)
    return [
        row[1:]
        for row in keys_df.dropna(subset=[key])
        .groupBy(range_id)
        .agg(F.min(key), F.max(key))
        .collect()
    ]


def in_ranges(key: str, ranges: Iterable[tuple[int, int]]) -> Column:
    return reduce(
        operator.or_, (col(key).between(low, high) for low, high in ranges), lit(False)
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate to the latest row per key by ``order_cols``, summing ``sum_cols`` over all of the key's rows.

    Uses an aggregate rather than a window, so a key with many versions is reduced before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *sum_cols)]
    latest = max_by(struct(*value_cols), struct(*order_cols)).alias("_latest")
    totals = [F.sum(name).alias(name) for name in sum_cols]
    return (
        df.groupBy(*keys)
        .agg(latest, *totals)
        .select(*keys, "_latest.*", *sum_cols)
        .select(df.columns)
    )


def fill_missing_labels(
    summary: DataFrame, column: str, labels: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Return a ``summary`` row for every label, filling ``count_cols`` with 0 for labels that have no data."""
    labels_df = create_local_dataframe(
        summary.sparkSession, [(label,) for label in labels], f"{column} string"
    )
    return labels_df.join(summary, column, "left").fillna(0, list(count_cols))
