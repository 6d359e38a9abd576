"""Storage helpers. Intermediate results are written to the cluster's shared storage and survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    spark_partition_id,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# A summary within both limits is embedded in the query plan and may be broadcast.
MAX_SUMMARY_ROWS = 20_000
MAX_SUMMARY_BYTES = 8 * 2**20

_OF_ANY_LENGTH = (StringType, BinaryType, ArrayType, MapType, StructType)

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="fieldclock-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/fieldclock/{label}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_entry_names(spark: SparkSession, location: str) -> list[str]:
    """List a folder's entry names or a file's own name. Return an empty list if ``location`` does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return (
        [status.getPath().getName() for status in file_system.listStatus(path)]
        if file_system.exists(path)
        else []
    )


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    file_system, path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def walk_files(spark: SparkSession, folder: str) -> Iterator[tuple[str, int]]:
    """Recursively yield the path and size in bytes of every file under ``folder``, including hidden files."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    for status in file_system.listStatus(path):
        if status.isDirectory():
            yield from walk_files(spark, status.getPath().toString())
        else:
            yield status.getPath().toString(), status.getLen()


def qualify_path(spark: SparkSession, location: str) -> str:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def read_file(spark: SparkSession, location: str) -> tuple[datetime, bytes]:
    """Return a file's modification time and content. A fallback for the occasional file Spark's readers can't load."""
    file_system, path = _resolve_hadoop_path(spark, location)
    modified_at = datetime.fromtimestamp(
        file_system.getFileStatus(path).getModificationTime() / 1000, UTC
    )
    with closing(file_system.open(path)) as stream:
        return modified_at, bytes(stream.readAllBytes())


def materialize(rows: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table for reuse and read it back, in ``session`` if one is given.

    The scratch table truncates the lineage, lets each consumer prune columns and gives the planner size
    statistics. It is deleted when the application ends, or when the enclosing :func:`scratch_scope` exits.

    An aggregate must also be materialized before it is joined back to rows with a skewed key. Otherwise the
    join shares a stage with the aggregation, and adaptive query execution can't split the skewed partitions.
    """
    spark = session or rows.sparkSession
    scope_dir = _scope_folder.get()
    folder = (
        f"{scope_dir}/{uuid.uuid4().hex}" if scope_dir else new_folder(spark, "scratch")
    )
    rows.write.parquet(folder)
    if not scope_dir:
        file_system, path = _resolve_hadoop_path(spark, folder)
        file_system.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(folder)


def fetch_within(rows: DataFrame, max_rows: int, max_bytes: int) -> pa.Table | None:
    """Collect ``rows`` as an Arrow table, or return None if either limit is exceeded.

    Variable-length values are measured before they are sent to the driver.
    """
    head = rows.limit(max_rows + 1).coalesce(1)
    varlen_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, _OF_ANY_LENGTH)
    ]
    if not varlen_cols:
        table = head.toArrow()
        return (
            table if table.num_rows <= max_rows and table.nbytes <= max_bytes else None
        )
    size = 8 * len(rows.columns) + sum(
        zeroifnull(octet_length(col(name).cast("string"))) for name in varlen_cols
    )
    flagged = head.withColumn(
        "_too_large",
        F.sum(size).over(Window.partitionBy(spark_partition_id())) > max_bytes,
    )
    table = flagged.withColumns(
        {name: when(~col("_too_large"), col(name)) for name in varlen_cols}
    ).toArrow()
    if table.num_rows > max_rows or any(table["_too_large"][:1].to_pylist()):
        return None
    return table.drop_columns("_too_large")


def compute_summary(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Compute an aggregate once, and return it with a flag for whether it is small enough to broadcast.

    A small result becomes a single-partition local relation, so grouping and sorting it needs no shuffle. A large
    result is materialized from the cache populated during the size check.
    """
    # Spark shares one cache entry between identical plans. Without the unique marker column, another thread could
    # unpersist it during the collect, and the single collecting task would then re-aggregate all partitions.
    marker_col = f"_{uuid.uuid4().hex}"
    cached = rows.withColumn(marker_col, lit(marker_col)).persist()
    try:
        table = fetch_within(
            cached.drop(marker_col), MAX_SUMMARY_ROWS, MAX_SUMMARY_BYTES
        )
        if table is None:
            return materialize(cached.drop(marker_col)), False
        return rows.sparkSession.createDataFrame(table, rows.schema).coalesce(1), True
    finally:
        cached.unpersist()


def materialize_summary(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, for an aggregate that is usually too small to be worth writing to storage."""
    return compute_summary(rows)[0]


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize an aggregate that will be joined back to its source rows.

    A small result is broadcast to avoid shuffling the source rows on a low-cardinality key.
    A large result is written to storage, and adaptive query execution handles any skew in the join.
    """
    summary, is_small = compute_summary(rows)
    return broadcast(summary) if is_small else summary


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write scratch tables created in this context to a new folder, and delete that folder on exit."""
    folder = new_folder(spark, "scratch")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, path = _resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
