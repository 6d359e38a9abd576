"""Read a folder of raw files into a DataFrame with one row per file."""

import re

from pyspark.sql import DataFrame, SparkSession

from fieldclock.operators.frames import union_all
from fieldclock.sources.tables import create_local_dataframe
from fieldclock.sources.workspace import (
    MAX_SUMMARY_BYTES,
    qualify_path,
    materialize,
    read_file,
    walk_files,
)

FOLDER_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

# Paths that Spark's file sources may skip as marker files or in-progress copies.
_HIDDEN_PATH_PATTERN = r"/[_.]|\._COPYING_$"


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under ``folder`` with the schema of Spark's ``binaryFile`` source.

    That source silently skips empty files and names starting with ``_`` or ``.``. Those few files are found by a
    separate listing and materialized to the shared folder in batches of a few megabytes.
    """
    root = qualify_path(spark, folder)
    files = spark.read.load(
        folder, "binaryFile", FOLDER_SCHEMA, recursiveFileLookup=True
    )
    dfs = [
        files.filter(
            ~files["path"].substr(len(root) + 1, 2**30).rlike(_HIDDEN_PATH_PATTERN)
        )
    ]
    buffer = []
    buffer_size = 0
    for path, length in walk_files(spark, folder):
        if not length or re.search(_HIDDEN_PATH_PATTERN, path.removeprefix(root)):
            modified_at, content = read_file(spark, path)
            buffer.append((path, modified_at, length, content))
            buffer_size += len(path) + length
        if buffer_size > MAX_SUMMARY_BYTES:
            dfs.append(
                materialize(create_local_dataframe(spark, buffer, FOLDER_SCHEMA))
            )
            buffer, buffer_size = [], 0
    return union_all([*dfs, create_local_dataframe(spark, buffer, FOLDER_SCHEMA)])
