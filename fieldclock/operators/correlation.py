"""Pearson correlations in long format. The coefficient is null if either variable is constant."""

from collections.abc import Mapping, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    regr_count,
    struct,
    try_subtract,
)
from pyspark.sql.types import NumericType

from fieldclock.functions import stats
from fieldclock.operators.encoding import Encoding
from fieldclock.operators.moments import collect_uncentered_moments
from fieldclock.sources.tables import create_local_dataframe

_SCHEMA = "column_a string, column_b string, correlation double"


def correlate_all(df: DataFrame, levels: Mapping[str, Sequence]) -> DataFrame:
    """Compute the correlation for every ordered pair of numeric columns and one-hot indicators of ``levels``.

    The numeric columns must not contain nulls.
    """
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    reference_row = df.select(numeric_cols).first()
    if reference_row is None:
        return create_local_dataframe(df.sparkSession, [], _SCHEMA)

    def subtract_reference(name: str) -> Column:
        """Subtract the reference value before casting to double, so large IDs don't lose precision."""
        exact_diff = try_subtract(name, lit(reference_row[name])).cast("double")
        return coalesce(exact_diff, col(name) - float(reference_row[name]))

    shifted_cols = {
        f"_{name}_shifted": subtract_reference(name) for name in numeric_cols
    }
    *feature_cols, label_col = shifted_cols
    moments = collect_uncentered_moments(
        df.withColumns(shifted_cols), Encoding(feature_cols, levels), label_col
    )
    scatter = np.array(
        [
            moments.scatter_times(basis_vector)
            for basis_vector in np.eye(len(moments.mean))
        ]
    )
    scatter = (scatter + scatter.T) / 2
    norms = np.sqrt(np.where(moments.squares > 0, moments.squares, np.nan))
    corr_matrix = np.clip(scatter / np.outer(norms, norms), -1, 1)
    np.fill_diagonal(corr_matrix, norms / norms)
    names = [*Encoding(numeric_cols[:-1], levels).names, numeric_cols[-1]]
    a, b = (
        pa.array(names).take(indices.ravel())
        for indices in np.indices(corr_matrix.shape)
    )
    pairs = pa.table(
        {
            "column_a": a,
            "column_b": b,
            "correlation": pa.array(corr_matrix.ravel(), from_pandas=True),
        }
    )
    return df.sparkSession.createDataFrame(pairs, _SCHEMA)


def correlate_pairwise(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute pairwise correlations per group for a small set of columns.

    Each pair uses only the rows where both values are non-null, counted in ``n_rows``.
    """
    pairs = [
        struct(
            lit(a).alias("column_a"),
            lit(b).alias("column_b"),
            col(a).cast("double").alias("a"),
            col(b).cast("double").alias("b"),
        )
        for a, b in combinations(columns, 2)
    ]
    return (
        df.select(*keys, inline(array(*pairs)))
        .groupBy(*keys, "column_a", "column_b")
        .agg(
            regr_count("a", "b").alias("n_rows"),
            stats.correlation(col("a"), col("b")).alias("correlation"),
        )
    )
