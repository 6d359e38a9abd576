"""Read and write tables. A data folder stores each table as a ``<name>.parquet`` or ``<name>.csv`` file or folder."""

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DoubleType, StructField, StructType

from fieldclock.functions import parsing
from fieldclock.functions.stats import finite_or_null
from fieldclock.sources.schemas import TABLES
from fieldclock.sources.versions import commit, committed_versions, latest_version
from fieldclock.sources.workspace import path_exists

# Approximate micro-batch size limit when processing a backlog.
MAX_BYTES_PER_BATCH = 64 * 2**30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a platform table without cleaning its values."""
    parquet_path = table_path(data_dir, name)
    csv_path = f"{data_dir}/{name}.csv"
    if not path_exists(spark, parquet_path) and path_exists(spark, csv_path):
        return read_csv_export(spark, csv_path, TABLES[name])
    return spark.read.schema(TABLES[name]).parquet(latest_version(spark, parquet_path))


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files of any size that share the same header. Missing columns are null and extra ones are ignored.

    Exports are expected to be valid, so a value that can't be cast to its column type fails the job. For files of
    mixed layout and quality, see :mod:`fieldclock.sources.extracts`.
    """
    raw_df = spark.read.csv(
        path,
        header=True,
        multiLine=True,
        escape='"',
        enforceSchema=False,
        mode="FAILFAST",
    )
    source_columns = {
        parsing.normalize_column_name(name): name for name in raw_df.columns
    }

    def cast_column(field: StructField) -> Column:
        if parsing.normalize_column_name(field.name) not in source_columns:
            return lit(None).cast(field.dataType)
        cell = col(source_columns[parsing.normalize_column_name(field.name)])
        type_error = raise_error(
            concat(lit(f"{parsing.invalid_type_message(field)}: "), cell)
        )
        return when(
            cell.isNotNull(),
            coalesce(parsing.parse_text_cell(cell, field.dataType), type_error),
        )

    return raw_df.select([cast_column(field).alias(field.name) for field in schema])


def read_table(
    spark: SparkSession, data_dir: str, name: str, where: Column | None = None
) -> DataFrame:
    """Read a platform table for analysis, replacing NaN and infinities with null.

    A later filter on a double column can't be pushed down to the Parquet reader, but the ``where`` predicate is.
    It must not match missing values.
    """
    df = read_raw_table(spark, data_dir, name)
    return (
        replace_non_finite_with_null(df)
        if where is None
        else replace_non_finite_with_null(df.where(where)).where(where)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a platform table as a stream of incoming Parquet files."""
    if not path_exists(spark, table_path(data_dir, name)):
        raise FileNotFoundError(
            f"There is no table {table_path(data_dir, name)} to read as a stream."
        )
    # A streaming source must be a folder or a glob pattern. A glob also supports single-file tables.
    parent, _, basename = latest_version(spark, table_path(data_dir, name)).rpartition(
        "/"
    )
    pattern = f"{parent}/{{{basename}}}"
    return replace_non_finite_with_null(
        build_stream_reader(spark, files_per_batch)
        .schema(TABLES[name])
        .parquet(pattern)
    )


def build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Build a stream reader that limits micro-batches by file count if given, otherwise by size."""
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)


def replace_non_finite_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null, since Spark would otherwise sort and sum them as numbers."""
    double_columns = [
        field.name for field in df.schema if field.dataType == DoubleType()
    ]
    return df.withColumns({name: finite_or_null(col(name)) for name in double_columns})


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Commit ``df`` as the latest version of the table ``folder/name`` and read it back."""
    path = commit(df, f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_output(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the latest version written by :func:`write_table`, using its stored schema."""
    return spark.read.parquet(latest_version(spark, f"{folder}/{name}"))


def read_batches(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all versions of a streaming output table, which has one version per micro-batch."""
    return spark.read.parquet(*committed_versions(spark, f"{folder}/{name}").values())


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few Python rows as a local relation, so the planner knows its size."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_json(spark: SparkSession, document: dict, folder: str, name: str) -> None:
    """Write a small JSON document to any file system that Spark supports."""
    json_df = create_local_dataframe(spark, [(json.dumps(document),)], "value string")
    commit(json_df, f"{folder}/{name}", file_format="text")


def read_json(spark: SparkSession, folder: str, name: str) -> dict:
    return json.loads(
        spark.read.text(latest_version(spark, f"{folder}/{name}")).first().value
    )
