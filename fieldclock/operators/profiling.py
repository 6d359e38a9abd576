"""Data profiling: column statistics, value frequencies and histograms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    get,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
)

from fieldclock.functions.times import epoch_micros
from fieldclock.operators.frames import fill_missing_labels
from fieldclock.operators.ordering import with_running_totals
from fieldclock.operators.trimming import ValueTally

N_HISTOGRAM_BINS = 50


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to long format, with ``column_name`` and the value as a string in ``category``."""
    string_cols = [col(name).cast("string").alias(name) for name in columns]
    return df.unpivot(list(keep), string_cols, "column_name", "category")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact null, distinct, zero and empty string counts, plus the min and max, for every column.

    All columns share one scan and one shuffle of their distinct values.
    """
    tagged_values = [
        _tagged_value(position, field) for position, field in enumerate(df.schema)
    ]
    values_df = df.select(inline(array(*tagged_values)))
    value_counts = values_df.groupBy("position", "whole", "fraction", "text").agg(
        count("*").alias("n")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    numeric_value = coalesce(col("whole").cast("double"), "fraction")
    is_null = numeric_value.isNull() & col("text").isNull()
    count_exprs = {
        "n_rows": F.sum("n"),
        "n_null": count_rows_where(is_null),
        "n_distinct": count_if(~is_null),
        "n_zero": count_rows_where(numeric_value == 0),
        "n_empty": count_rows_where(col("text") == ""),
    }
    summary = value_counts.groupBy(
        get(lit(df.columns), "position").alias("column_name")
    ).agg(
        *[expr.alias(name) for name, expr in count_exprs.items()],
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
    )

    def restrict_to_type(data_type: type, metric: str) -> Column:
        columns = [
            field.name for field in df.schema if isinstance(field.dataType, data_type)
        ]
        return when(col("column_name").isin(columns), col(metric)).alias(metric)

    return fill_missing_labels(
        summary, "column_name", df.columns, list(count_exprs)
    ).select(
        "column_name",
        "n_rows",
        "n_null",
        "n_distinct",
        (col("n_distinct") == col("n_rows")).alias("is_unique"),
        restrict_to_type(NumericType, "n_zero"),
        restrict_to_type(StringType, "n_empty"),
        restrict_to_type(NumericType, "min_value"),
        restrict_to_type(NumericType, "max_value"),
    )


def rank_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rank each column's values, including null, by descending count, with their share and cumulative share."""
    counts = (
        unpivot_categories(df, columns)
        .groupBy("column_name", "category")
        .agg(count("*").alias("n_rows"))
    )
    order = [desc("n_rows"), asc_nulls_last("category")]
    measures = {"rank_no": lit(1), "n_so_far": col("n_rows")}
    return with_running_totals(
        counts, ["column_name"], order, measures, is_summary=True
    ).select(
        "column_name",
        "category",
        "n_rows",
        (col("n_rows") / col("n_so_far_total")).alias("share"),
        col("rank_no").cast("int"),
        (col("n_so_far") / col("n_so_far_total")).alias("running_share"),
    )


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, n_bins: int = N_HISTOGRAM_BINS
) -> DataFrame:
    """Count each group's values in ``n_bins`` equal-width bins over the group's range, including empty bins.

    Bins include their lower edge, and the last bin also includes the maximum. A zero-width range is padded by
    0.5 on each side. Values are binned as decimals with 18 places, so 0.3 falls exactly on a bin edge
    at 0.3. Floating-point division is used only for ranges that reach 1e14.
    """
    value_counts = ValueTally.of(df, keys, value_col).with_stats()
    low = col("low")
    span = col("high") - col("low")
    bin_no = col("bin_no")
    exact_value, exact_low, exact_high = (
        col(name).try_cast("decimal(32,18)") for name in (value_col, "low", "high")
    )
    exact_index = call_function(
        "div", (exact_value - exact_low) * n_bins, exact_high - exact_low
    )
    bin_index = when(span > 0, floor((col(value_col) - low) / span * n_bins)).otherwise(
        n_bins // 2
    )
    bin_index = when(exact_high > exact_low, exact_index).otherwise(bin_index)
    assigned_bin = least(bin_index + 1, lit(n_bins)).cast("int")
    # Explode each group's minimum into every bin to preserve empty bins. It is counted only in its assigned bin.
    bins = when(col(value_col) == low, sequence(lit(1), lit(n_bins))).otherwise(
        array(assigned_bin)
    )

    def get_bin_edge(index: Column) -> Column:
        return when(span > 0, low + span * index / n_bins).otherwise(
            low - 0.5 + index / n_bins
        )

    return (
        value_counts.withColumn("bin_no", explode(bins))
        .groupBy(
            *keys,
            bin_no,
            get_bin_edge(bin_no - 1).alias("bin_low"),
            get_bin_edge(bin_no).alias("bin_high"),
        )
        .agg(
            F.sum(when(bin_no == assigned_bin, col("n_rows")).otherwise(0)).alias(
                "n_rows"
            )
        )
    )


def require_unique_key(df: DataFrame, key: str) -> None:
    """Raise ``ValueError`` with an example value if ``key`` contains nulls or duplicates."""
    counts = df.groupBy(key).agg(count("*").alias("n_rows"))
    violation = counts.filter(col(key).isNull() | (col("n_rows") > 1)).first()
    if violation:
        key_value = "null" if violation[key] is None else violation[key]
        raise ValueError(
            f"{key} must be filled and unique, but {key_value} occurs in {violation.n_rows} row(s)."
        )


def _tagged_value(position: int, field: StructField) -> Column:
    """Build a struct of the column's position and its value, stored losslessly in a long, double or string field."""
    value = col(field.name)
    if isinstance(field.dataType, TimestampNTZType):
        field_values = {"whole": epoch_micros(value)}
    elif isinstance(field.dataType, IntegralType):
        field_values = {"whole": value}
    elif isinstance(field.dataType, FractionalType):
        field_values = {"fraction": value}
    else:
        field_values = {"text": value}
    field_types = {"whole": "long", "fraction": "double", "text": "string"}
    return struct(
        lit(position).alias("position"),
        *[
            field_values.get(name, lit(None)).cast(data_type).alias(name)
            for name, data_type in field_types.items()
        ],
    )
