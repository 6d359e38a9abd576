"""Write intermediate tables to shared cluster storage to truncate lineage and survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fieldclock.sources.workspace import new_folder

_ROW_GROUP_BYTES = 16 * 2**20

_WRITE_SETTINGS = {
    # Operators rely on adaptive query execution to handle skewed join keys, regardless of the session config.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A table's shuffle files are no longer needed once it is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


class Scratch:
    """Context manager that tracks an operator's temporary tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.discard(*self._folders)

    def store(self, df: DataFrame) -> DataFrame:
        """Eagerly write ``df`` to a temporary table and return a DataFrame that reads from it."""
        folder = new_folder(self._spark, "corpus")
        table = _write_and_reload(df, folder)
        self._folders[table] = folder
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables created by :meth:`store`. They must not be read afterwards."""
        for table in tables:
            file_system, path = _resolve_hadoop_path(
                self._spark, self._folders.pop(table)
            )
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a table that is retained until the application exits."""
    return _write_and_reload(df, new_folder(df.sparkSession, "corpus"))


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    spark = df.sparkSession
    with _override_spark_conf(spark, _WRITE_SETTINGS):
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(folder)
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
