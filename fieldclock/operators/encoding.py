"""Feature encoding: pass numeric columns through unchanged and one-hot encode categorical columns."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    from_json,
    lit,
    nullifzero,
    posexplode,
)

from fieldclock.operators.ordering import with_rank
from fieldclock.sources.tables import create_local_dataframe
from fieldclock.sources.workspace import fetch_within, materialize_lookup

# Spark models hold one parameter per feature in a single process. For higher cardinality, see learn_vocabulary.
MAX_LEVELS = 1_000_000
MAX_LEVEL_BYTES = 128 * 2**20
# Columns with more levels than this use a lookup join instead of an array search.
_MAX_SEARCHED_LEVELS = 64


@dataclass(frozen=True)
class FeatureSet:
    """The numeric and categorical input columns available to a model."""

    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()


@dataclass(frozen=True)
class Encoding:
    """A feature set with its categorical levels. Features are indexed from 0: numeric first, then indicators."""

    numeric: Sequence[str]
    levels: Mapping[str, Sequence]

    @classmethod
    def learn(cls, rows: DataFrame, features: FeatureSet) -> "Encoding":
        """Fit an encoding whose levels are each categorical column's distinct non-null values, sorted ascending."""
        columns, levels = features.categorical, {}
        if columns:
            level_counts = rows.groupingSets(
                [[name] for name in columns], *columns
            ).count()
            level_table = fetch_within(
                level_counts.dropna(how="all", subset=columns),
                MAX_LEVELS,
                MAX_LEVEL_BYTES,
            )
            if level_table is None:
                raise ValueError(
                    f"{columns} have too many levels for indicators; use learn_vocabulary."
                )
            levels = {
                name: sorted(level_table[name].drop_null().to_pylist())
                for name in columns
            }
        return cls(list(features.numeric), levels)

    @property
    def names(self) -> list[str]:
        return [
            *self.numeric,
            *(f"{c}_{level}" for c, levels in self.levels.items() for level in levels),
        ]

    @property
    def width(self) -> int:
        return len(self.numeric) + sum(map(len, self.levels.values()))

    @property
    def position_columns(self) -> list[str]:
        return [f"_{column}_position" for column in self.levels]

    def with_positions(self, rows: DataFrame) -> DataFrame:
        """Add :attr:`position_columns`: the feature index of each column's active indicator, or null if none."""
        offset = len(self.numeric)
        for (column, levels), position_col in zip(
            self.levels.items(), self.position_columns, strict=True
        ):
            level_type = rows.schema[column].dataType.simpleString()
            if len(levels) <= _MAX_SEARCHED_LEVELS:
                level_position = array_position(
                    array_literal(levels, level_type), col(column)
                )
                rows = rows.withColumn(
                    position_col,
                    (nullifzero(level_position) + (offset - 1)).cast("int"),
                )
            else:
                schema = f"{position_col} int, {column} {level_type}"
                lookup_df = create_local_dataframe(
                    rows.sparkSession, enumerate(levels, offset), schema
                )
                rows = rows.join(materialize_lookup(lookup_df), column, "left").select(
                    *rows.columns, position_col
                )
            offset += len(levels)
        return rows

    def with_vector(self, rows: DataFrame) -> DataFrame:
        """Add ``features``, an MLlib vector in the order of :attr:`names`."""
        rows = self.with_positions(rows)
        offset = len(self.numeric)
        ohe_cols = []
        for position_col, levels in zip(
            self.position_columns, self.levels.values(), strict=True
        ):
            if levels:
                # Null and unseen values get the last index, which the encoder drops. Setting the category
                # count in the metadata lets the encoder fit without scanning the data.
                index = coalesce(col(position_col) - offset, lit(len(levels))).cast(
                    "double"
                )
                metadata = {"ml_attr": {"type": "nominal", "num_vals": len(levels) + 1}}
                rows = rows.withColumn(position_col, index).withMetadata(
                    position_col, metadata
                )
                ohe_cols.append(f"{position_col}_vector")
                rows = (
                    OneHotEncoder(inputCol=position_col, outputCol=ohe_cols[-1])
                    .fit(rows)
                    .transform(rows)
                )
            offset += len(levels)
        assembler = VectorAssembler(
            inputCols=[*self.numeric, *ohe_cols],
            outputCol="features",
            handleInvalid="keep",
        )
        return assembler.transform(rows).drop(*ohe_cols, *self.position_columns)

    def indicators(self) -> dict[str, Column]:
        """Return the 0/1 indicator expressions by feature name. Null and unseen values encode as all zeros."""
        return {
            f"{column}_{level}": col(column).eqNullSafe(level).cast("int")
            for column, levels in self.levels.items()
            for level in levels
        }

    def feature_array(self) -> Column:
        """Return all feature values as an array in the order of :attr:`names`."""
        return array(*self.numeric, *self.indicators().values()).cast("array<double>")

    def explode(self, rows: DataFrame) -> DataFrame:
        """Explode each input row into one row per feature, with ``position``, ``feature_name`` and ``raw_value``."""
        return rows.select(
            "*", posexplode(self.feature_array()).alias("position", "raw_value")
        ).withColumn(
            "feature_name", array_literal(self.names, "string")[col("position")]
        )


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal with one JVM call rather than one per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def learn_vocabulary(categories: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Index each group's distinct ``category`` values from 0. The result is a DataFrame with no cardinality limit."""
    levels = categories.select(*groups, "category").dropna().distinct()
    return with_rank(levels, groups, ["category"], is_summary=True).select(
        *groups,
        "category",
        (col("rank_no") - 1).alias("level_no"),
        col("group_size").alias("n_levels"),
    )


def apply_vocabulary(
    categories: DataFrame, vocabulary: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Add ``level_no`` (null for out-of-vocabulary values) and the vocabulary size ``n_levels``."""
    vocabulary_sizes = materialize_lookup(
        vocabulary.select(*groups, "n_levels").distinct()
    )
    return (
        categories.join(vocabulary.drop("n_levels"), [*groups, "category"], "left")
        .join(vocabulary_sizes, list(groups), "left")
        .select(
            *categories.columns,
            "level_no",
            coalesce("n_levels", lit(0)).alias("n_levels"),
        )
    )
