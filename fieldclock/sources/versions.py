"""Store outputs as numbered versions, so that replacing an output is atomic and non-destructive.

Every write goes to its own folder, such as ``v000003-1f0c9a2b``, and Spark's ``_SUCCESS`` marker acts as the
commit. Partial writes are never read, and concurrent readers of earlier versions are unaffected.
"""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from fieldclock.sources.workspace import list_entry_names, glob_paths

_VERSION_NAME = re.compile(r"v([0-9]+)-[0-9a-f]{8}")


def committed_versions(spark: SparkSession, path: str) -> dict[int, str]:
    """Map each committed version of ``path`` to its folder, in ascending order."""
    folders = [
        marker.removesuffix("/_SUCCESS")
        for marker in glob_paths(spark, path, "v*/_SUCCESS")
    ]
    matches = {
        folder: _VERSION_NAME.fullmatch(folder.rpartition("/")[2]) for folder in folders
    }
    return dict(
        sorted((int(match[1]), folder) for folder, match in matches.items() if match)
    )


def latest_version(spark: SparkSession, path: str) -> str:
    """Return the folder of the latest committed version of ``path``, or ``path`` itself if there is none."""
    return next(reversed(committed_versions(spark, path).values()), path)


def new_version(spark: SparkSession, path: str, version: int | None = None) -> str:
    """Return a unique folder path for ``version`` (the next by default). Raise if ``path`` contains other data."""
    matches = [
        _VERSION_NAME.fullmatch(name)
        for name in list_entry_names(spark, path)
        if not name.startswith(".")
    ]
    if not all(matches):
        raise FileExistsError(
            f"{path} was not written by fieldclock; choose another output folder."
        )
    if version is None:
        version = max((int(match[1]) for match in matches), default=-1) + 1
    return f"{path}/v{version:06}-{uuid.uuid4().hex[:8]}"


def commit(
    df: DataFrame,
    path: str,
    version: int | None = None,
    file_format: str = "parquet",
    **options,
) -> str:
    """Write ``df`` as a version of ``path`` (the next by default) and return its folder."""
    folder = new_version(df.sparkSession, path, version)
    # Force the _SUCCESS marker: some clusters disable it, and no version would ever count as committed.
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
        folder, file_format, **options
    )
    return folder


def commit_if_absent(df: DataFrame, path: str, version: int) -> None:
    """:func:`commit` a version unless it is already committed, so that replaying a step is idempotent."""
    if version not in committed_versions(df.sparkSession, path):
        commit(df, path, version)
