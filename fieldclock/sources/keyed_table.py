"""Merge-on-read upserts on plain Parquet.

Each version is either a full snapshot or a delta of changed rows, so the cost of an upsert scales with its changes.
Committed versions are immutable, which lets an interrupted job replay its last step against the previous state of
the table.

Every few versions, the deltas are compacted into files that are range-partitioned by key. Only files whose range
contains a changed key are rewritten; the rest are carried over in the manifest, so unchanged data adds no cost.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from fieldclock.operators.frames import (
    in_ranges,
    compute_key_ranges,
    latest_per_key,
    union_all,
)
from fieldclock.sources.tables import create_local_dataframe
from fieldclock.sources.versions import commit, commit_if_absent, committed_versions

_WHOLE = "whole"
_CHANGES = "changes"
_RANGES = "ranges"
_FILE_LISTS = "file_lists"
_FILE_LIST_SCHEMA = "file string, low long, high long"


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table whose primary key is ``keys``, which must not be null. ``schema`` is a DDL string.

    Lookups and upserts require the first key column to be an integer.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    compact_every: int = 16
    rows_per_file: int = 2_000_000

    def next_version(self) -> int:
        return max(self._versions(_WHOLE) | self._versions(_CHANGES), default=-1) + 1

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current state of the table, or its state just prior to version ``before``.

        ``matching`` filters the result with a semi join on its columns, which must include the first key column.
        """
        kind, base, changes = self._live_versions(before)
        if not base and not changes:
            return self._load_files([])
        key_ranges = (
            None if matching is None else compute_key_ranges(matching, self.keys[0])
        )
        range_filter = in_ranges(self.keys[0], key_ranges or [])
        if kind == _WHOLE:
            rows = self._load(_WHOLE, base)
        else:
            rows = self._load_files(
                [
                    file
                    for file, low, high in self._file_list(base)
                    if key_ranges is None
                    or any(low <= end and start <= high for start, end in key_ranges)
                ]
            )

        def filter_matching(df: DataFrame) -> DataFrame:
            if matching is None:
                return df
            return (
                df.filter(range_filter)
                .join(matching, matching.columns, "left_semi")
                .select(df.columns)
            )

        return (
            self._apply(filter_matching(rows), filter_matching(self._logged(changes)))
            if changes
            else filter_matching(rows)
        )

    def replace(self, version: int, rows: DataFrame) -> None:
        """Commit ``rows`` as a full snapshot, unless already committed. Missing columns are read as null."""
        self._commit(_WHOLE, version, rows)

    def upsert(
        self, version: int, rows: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` and delete the keys in ``removed``, unless already committed. Their keys must not overlap."""
        if version == 0:
            self.replace(version, rows)
            return
        changes = rows.withColumn("_removed", lit(False))
        if removed is not None:
            tombstones = removed.select(*self.keys, lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit(_CHANGES, version, changes)
        if len(self._live_versions(version + 1)[2]) >= self.compact_every:
            self._compact(version)

    def _compact(self, version: int) -> None:
        """Compact the deltas into range-partitioned files. The manifest is written last and acts as the commit."""
        key, (kind, base, changes) = self.keys[0], self._live_versions(version + 1)
        change_log = self._logged(changes)
        files = self._file_list(base) if kind == _FILE_LISTS else []
        touched_files = _find_files_for_keys(change_log.select(key), files)
        rows = (
            self._load(_WHOLE, base)
            if kind == _WHOLE
            else self._load_files(sorted(touched_files))
        )
        merged = (
            self._apply(rows, change_log)
            .repartitionByRange(*self.keys)
            .sortWithinPartitions(key)
        )
        folder = commit(
            merged,
            f"{self.path}/{_RANGES}",
            version,
            maxRecordsPerFile=self.rows_per_file,
        )

        relative_path = concat(
            lit(f"{folder.rpartition('/')[2]}/"), col("_metadata.file_name")
        )
        new_files = (
            self._load(_RANGES, folder)
            .groupBy(relative_path)
            .agg(F.min(key), F.max(key))
        )
        unchanged_files = create_local_dataframe(
            self.spark,
            [file for file in files if file[0] not in touched_files],
            _FILE_LIST_SCHEMA,
        )
        commit(
            unchanged_files.union(new_files).repartition(1),
            f"{self.path}/{_FILE_LISTS}",
            version,
        )

    def _logged(self, changes: Sequence[str]) -> DataFrame:
        return union_all(
            self._load(_CHANGES, folder).withColumn("_step", lit(i))
            for i, folder in enumerate(changes)
        )

    def _apply(self, rows: DataFrame, change_log: DataFrame) -> DataFrame:
        latest = latest_per_key(change_log, self.keys, ["_step"]).filter("NOT _removed")
        unchanged = rows.join(
            change_log.select(*self.keys), list(self.keys), "left_anti"
        )
        return unchanged.select(rows.columns).union(latest.select(rows.columns))

    def _file_list(self, folder: str | None) -> list[tuple[str, int, int]]:
        return (
            self.spark.read.schema(_FILE_LIST_SCHEMA).parquet(folder).collect()
            if folder
            else []
        )

    def _load_files(self, files: Sequence[str]) -> DataFrame:
        if not files:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{_RANGES}/{file}" for file in files)
        )

    def _commit(self, kind: str, version: int, rows: DataFrame) -> None:
        commit_if_absent(
            rows.sortWithinPartitions(self.keys[0]), f"{self.path}/{kind}", version
        )

    def _load(self, kind: str, folder: str) -> DataFrame:
        schema = f"{self.schema}, _removed boolean" if kind == _CHANGES else self.schema
        return self.spark.read.schema(schema).parquet(folder)

    def _versions(self, kind: str, before: int | None = None) -> dict[int, str]:
        folders = committed_versions(self.spark, f"{self.path}/{kind}")
        return {
            version: folder
            for version, folder in folders.items()
            if before is None or version < before
        }

    def _live_versions(
        self, before: int | None
    ) -> tuple[str | None, str | None, list[str]]:
        """Return the kind and folder of the latest snapshot, if any, and the folders of later deltas, oldest first."""
        snapshots = [
            (*version, kind)
            for kind in (_WHOLE, _FILE_LISTS)
            for version in self._versions(kind, before).items()
        ]
        base_version, base, kind = max(snapshots, default=(-1, None, None))
        return (
            kind,
            base,
            [
                folder
                for version, folder in self._versions(_CHANGES, before).items()
                if version > base_version
            ],
        )


def _find_files_for_keys(
    keys: DataFrame, files: Sequence[tuple[str, int, int]]
) -> set[str]:
    """Return the file names of the ``(file, low, high)`` entries whose range contains any of ``keys``."""
    if not files:
        return set()
    names, lows, highs = zip(*files, strict=True)

    def find_file_indices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_keys = np.sort(batch.column(0).to_numpy())
            file_indices = np.flatnonzero(
                sorted_keys.searchsorted(lows)
                < sorted_keys.searchsorted(highs, "right")
            )
            yield pa.record_batch({"number": file_indices})

    return {
        names[row.number]
        for row in keys.mapInArrow(find_file_indices, "number long")
        .distinct()
        .collect()
    }
