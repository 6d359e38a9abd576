"""Build document row keys and join per-document results back to their rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    lit,
    struct,
    xxhash64,
    zip_with,
)

ROW_KEY = ["id", "tag"]
SPANS_TYPE = "array<struct<start:int,stop:int>>"

_NULL_ID_SENTINEL = 2**63 - 1


def row_key() -> list[Column]:
    """Return a deterministic, non-null key shared only by rows with the same id and text.

    The key sorts rows by ``doc_id`` with nulls last, breaking ties by a hash of the text.
    """
    return [
        coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL)).alias("id"),
        xxhash64(col("doc_id").isNull(), "text").alias("tag"),
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it doesn't collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame, result: Column, build_columns: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Evaluate ``result`` once per row and add the columns that ``build_columns`` derives from it."""
    result_col = unique_column_name(df, "result")
    return (
        df.withColumn(result_col, result)
        .withColumns(build_columns(col(result_col)))
        .drop(result_col)
    )


def join_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``results`` to ``docs`` and add the columns that ``build_columns`` derives from each result struct.

    The struct is null for unmatched rows. ``results`` must have at most one row per :func:`row_key`.
    """
    key_col = unique_column_name(docs, "key")
    result_col = unique_column_name(docs, "found")
    packed = results.select(
        struct(*ROW_KEY).alias(key_col),
        struct(*results.drop(*ROW_KEY).columns).alias(result_col),
    )
    joined = docs.withColumn(key_col, struct(*row_key())).join(packed, key_col, "left")
    return joined.withColumns(build_columns(col(result_col))).drop(key_col, result_col)


def select_unique_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each :func:`row_key` in ``keys``.

    Rows are deduplicated map-side before the only shuffle of the texts, and the join reuses that partitioning.
    """
    # Avoid a struct key: the join would cast it to make its fields nullable, which would shuffle every text again.
    key_cols = [unique_column_name(docs, name) for name in ROW_KEY]
    deduplicated = docs.withColumns(
        dict(zip(key_cols, row_key(), strict=True))
    ).dropDuplicates(key_cols)
    return deduplicated.join(
        keys.select(*ROW_KEY).toDF(*key_cols).distinct(), key_cols
    ).drop(*key_cols)


def merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping half-open spans. The spans must be sorted, with non-decreasing end offsets."""
    first_spans = F.filter(
        spans, lambda span, i: coalesce(span.start > get(spans, i - 1).stop, lit(True))
    )
    last_spans = F.filter(
        spans, lambda span, i: coalesce(span.stop < get(spans, i + 1).start, lit(True))
    )
    return zip_with(
        first_spans,
        last_spans,
        lambda a, b: struct(a.start.alias("start"), b.stop.alias("stop")),
    )


def spans_or_empty(spans: Column) -> Column:
    return coalesce(spans, array().cast(SPANS_TYPE))


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda total, span: total + span.stop - span.start
    )
