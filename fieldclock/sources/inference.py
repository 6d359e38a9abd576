"""Infer column types for files without a schema by scanning every field of every file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    get,
    lit,
    lower,
    posexplode,
    replace,
    substring,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from fieldclock.functions import parsing
from fieldclock.sources.file_formats import DATE, NUMBER, TEXT

FIELD_KINDS = ("n_empty", "n_whole", "n_decimal", "n_timestamp", "n_text")
# More distinct column names than this indicates missing headers rather than a very wide table.
MAX_COLUMNS = 2_000

TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "timestamp": TimestampNTZType(),
    "string": StringType(),
}


def count_field_kinds(columns: DataFrame) -> DataFrame:
    """Count ``n_files`` and ``FIELD_KINDS`` per ``header_name`` of :func:`fieldclock.sources.extracts.csv_columns`."""
    field = col("field")
    kind = (
        when(field == "", "n_empty")
        .when(field.rlike(parsing.INTEGER_PATTERN), "n_whole")
        .when(field.rlike(parsing.DECIMAL_PATTERN), "n_decimal")
        .when(
            parsing.parse_text_cell(field, TimestampNTZType()).isNotNull(),
            "n_timestamp",
        )
        .when(field.isNotNull(), "n_text")
    )
    return (
        columns.select("file_id", "header_name", explode_outer("fields").alias("field"))
        .withColumn("kind", kind)
        .groupBy("header_name", "file_id")
        .agg(*[count_if(col("kind") == name).alias(name) for name in FIELD_KINDS])
        .groupBy("header_name")
        .agg(
            count("*").alias("n_files"),
            *[F.sum(name).alias(name) for name in FIELD_KINDS],
        )
    )


def narrowest_type(min_share: float = 1.0) -> Column:
    """Return the name of the narrowest type matching at least ``min_share`` of a column's non-empty fields.

    A single decimal widens a numeric column to ``double``, since it is a valid value, unlike ``2 hrs``.
    """
    n_numeric = col("n_whole") + col("n_decimal")
    n_non_empty = n_numeric + col("n_timestamp") + col("n_text")
    return (
        when(n_non_empty == 0, "string")
        .when(
            n_numeric >= min_share * n_non_empty,
            when(col("n_decimal") == 0, "bigint").otherwise("double"),
        )
        .when(col("n_timestamp") >= min_share * n_non_empty, "timestamp")
        .otherwise("string")
    )


def infer_schema(columns: DataFrame, min_share: float) -> StructType:
    """Infer the schema of CSV files, sorted by name. Columns whose names differ only in case and underscores are merged."""
    return _build_schema(
        count_field_kinds(columns)
        .groupBy(_normalize_name(col("header_name")))
        .agg(
            F.min("header_name").alias("name"),
            *[F.sum(name).alias(name) for name in FIELD_KINDS],
        )
        .select("name", narrowest_type(min_share))
    )


def infer_sheet_schema(records: DataFrame) -> StructType:
    """Infer a schema that fits every cell returned by :func:`fieldclock.sources.extracts.decode_whole_sheet`."""
    exploded = records.select(
        "cells",
        "kinds",
        "counts_from_1904",
        posexplode("names").alias("position", "name"),
    )
    cells = exploded.select("name", "counts_from_1904", *_cell_at(col("position")))
    cell = col("cell")
    candidate_types = ("bigint", "double", "timestamp")
    can_cast = [
        bool_and(
            when(
                cell.isNotNull(), _cast_cell(TYPES[name], cell, col("kind")).isNotNull()
            )
        )
        for name in candidate_types
    ]
    type_name = coalesce(*map(when, can_cast, candidate_types), lit("string"))
    return _build_schema(cells.groupBy("name").agg(type_name))


def sheet_value(field: StructField) -> Column:
    """Return a record's typed value for a ``field`` inferred by :func:`infer_sheet_schema`."""
    return _cast_cell(
        field.dataType, *_cell_at(array_position("names", field.name).cast("int") - 1)
    )


def _cell_at(position: Column) -> tuple[Column, Column]:
    return get("cells", position).alias("cell"), substring(
        "kinds", position + 1, 1
    ).alias("kind")


def _cast_cell(data_type: DataType, cell: Column, kind: Column) -> Column:
    """Cast a workbook cell, or return null. Date-formatted numbers are read as timestamps, even when cast to string."""

    def parse_numeric(target_type: DataType) -> Column:
        return parsing.parse_numeric_cell(cell, target_type, col("counts_from_1904"))

    serial_time = when(kind == DATE, parse_numeric(TimestampNTZType()))
    if data_type == StringType():
        return coalesce(serial_time.cast("string"), cell)
    if data_type == TimestampNTZType():
        return serial_time.when(kind == TEXT, parsing.parse_text_cell(cell, data_type))
    is_number = (kind == NUMBER) | (
        (kind == TEXT) & cell.rlike(parsing.DECIMAL_PATTERN)
    )
    if data_type == LongType():
        is_number &= parse_numeric(DoubleType()) % 1 == 0
    return when(is_number, parse_numeric(data_type))


def _build_schema(names_and_types: DataFrame) -> StructType:
    columns = names_and_types.take(MAX_COLUMNS + 1)
    if len(columns) > MAX_COLUMNS:
        raise ValueError(
            f"The files name more than {MAX_COLUMNS} different columns; do they all have a header?"
        )
    return StructType(
        [StructField(name, TYPES[type_name]) for name, type_name in sorted(columns)]
    )


def _normalize_name(name: Column) -> Column:
    return replace(lower(name), lit("_"))
