"""Ingest workbooks and CSV files from district offices into typed tables.

Files are distributed across tasks and parsed into records. Spark expressions then cast and validate every
record, so that an invalid value or file is quarantined instead of failing the job.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from functools import partial
from itertools import batched, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    convert_timezone,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    substring,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldclock.domain import TIME_LOG_SHEET
from fieldclock.functions import parsing
from fieldclock.sources import schemas
from fieldclock.sources.file_formats import (
    DATE,
    NUMBER,
    READ_ERRORS,
    TEXT,
    Cells,
    Workbook,
    parse_csv_records,
)
from fieldclock.sources.folders import FOLDER_SCHEMA, read_folder
from fieldclock.sources.tables import (
    build_stream_reader,
    read_table,
    stream_table,
    table_path,
)
from fieldclock.sources.workspace import materialize, path_exists

XLSX, CSV = "xlsx", "csv"
FILE_TYPES = (XLSX, CSV)

# The tables that a file can contain.
JOBS, TIME_LOG = "jobs", "time_log"
SHEET_SCHEMAS = {JOBS: schemas.JOBS, TIME_LOG: schemas.TIME_SHEET}

STATUS_READ = "read"

_FILE_COLUMNS = ("file_id", "file_name", "delivered_at")
# For each requested sheet, a file yields one record per data row plus a status record with a null row_no.
_RECORD_SCHEMA = (
    "file_id long, file_name string, delivered_at timestamp_ntz, sheet string, row_no int, "
    "cells array<string>, kinds string, counts_from_1904 boolean, outcome string, has_log_sheet boolean, "
    "reason string"
)
_COLUMN_SCHEMA = "file_id long, header_name string, fields array<string>"
_ROWS_PER_BATCH = 4096
_MIN_SPLITS_PER_CORE = 4


def read_extracts(
    spark: SparkSession, source: str, file_type: str | None = None
) -> DataFrame:
    """Read delivered files as rows of the ``extract_files`` table, optionally filtered by file type.

    ``source`` is a data folder containing that table, or a folder of raw files. For raw files, the
    extension determines the file type and the modification time is used as the delivery time.
    """
    if file_type not in (None, *FILE_TYPES):
        raise ValueError(_unknown_type_message(file_type))
    if path_exists(spark, table_path(source, "extract_files")):
        files = read_table(spark, source, "extract_files")
    else:
        files = _to_extract_files(read_folder(spark, source))
    return files.where(col("file_type") == file_type) if file_type else files


def stream_extracts(
    spark: SparkSession, source: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read delivered files as a stream. See :func:`read_extracts`.

    In a folder of raw files, names starting with ``_`` or ``.`` are treated as in-progress uploads, and empty
    files are skipped.
    """
    if path_exists(spark, table_path(source, "extract_files")):
        return stream_table(spark, source, "extract_files", files_per_batch)
    reader = build_stream_reader(spark, files_per_batch)
    return _to_extract_files(
        reader.load(source, "binaryFile", FOLDER_SCHEMA, recursiveFileLookup=True)
    )


def decode_files(files: DataFrame, sheets: Sequence[str]) -> DataFrame:
    """Decode ``sheets`` into untyped records. Each file is opened once, regardless of the number of sheets."""
    return _flat_map_files(
        files, partial(_iter_file_records, sheets=tuple(sheets)), _RECORD_SCHEMA
    )


def decode_csv_columns(files: DataFrame, names: Sequence[str]) -> DataFrame:
    """Decode the columns ``names`` of CSV files into untyped records, skipping repeated headers."""

    def iter_records(opened: pa.ListArray, _: str) -> Iterator[dict]:
        return _iter_csv_rows(
            opened,
            _find_column_positions(enumerate(opened[0].as_py()), names),
            ~_equals_header(opened),
        )

    return _flat_map_files(
        files,
        partial(_iter_file_records, sheets=(CSV,), records_of=iter_records),
        _RECORD_SCHEMA,
    )


def decode_whole_sheet(files: DataFrame, sheet_name: str | None) -> DataFrame:
    """Decode a sheet (the first by default) into untyped records of non-empty cells and their column ``names``."""
    iter_records = partial(
        _iter_file_records, sheets=(sheet_name,), records_of=_iter_named_cells
    )
    return _flat_map_files(
        files, iter_records, f"{_RECORD_SCHEMA}, names array<string>"
    )


def csv_columns(files: DataFrame) -> DataFrame:
    """Return the ``fields`` for each ``header_name`` of every readable CSV file, in batches of a few thousand per row.

    Repeated headers and records with the wrong field count are skipped. A file with no records yields empty ``fields``.
    """
    return _flat_map_files(files, _iter_csv_columns, _COLUMN_SCHEMA)


def type_cells(
    records: DataFrame, schema: StructType, names: Sequence[str]
) -> DataFrame:
    """Cast each record's cells to ``schema`` as the columns ``names``, and set ``reason`` if any cast fails."""
    typed_columns, type_errors = {}, []
    for position, (name, field) in enumerate(zip(names, schema, strict=True)):
        cell = get("cells", position)
        kind = substring("kinds", position + 1, 1)
        parsed_number = parsing.parse_numeric_cell(
            cell, field.dataType, col("counts_from_1904")
        )
        parsed_text = parsing.parse_text_cell(cell, field.dataType)
        typed_columns[name] = when(kind == TEXT, parsed_text).when(
            kind.isin(NUMBER, DATE), parsed_number
        )
        type_errors.append(
            when(
                cell.isNotNull() & col(name).isNull(),
                parsing.invalid_type_message(field),
            )
        )
    error_message = nullif(concat_ws("; ", *type_errors), lit(""))
    return records.withColumns(typed_columns).withColumn(
        "reason", coalesce("reason", error_message)
    )


def type_records(records: DataFrame, sheet: str) -> DataFrame:
    """Cast and validate one sheet's records, setting ``reason`` on those that can't be loaded."""
    missing_key_error = when(
        col("row_no").isNotNull() & col("job_id").isNull(), "job_id is missing"
    )
    return (
        type_cells(
            records.where(col("sheet") == sheet),
            SHEET_SCHEMAS[sheet],
            SHEET_SCHEMAS[sheet].names,
        )
        .withColumn("reason", coalesce("reason", missing_key_error))
        .withColumn("cells", when(col("reason").isNotNull(), col("cells")))
        .drop("kinds", "counts_from_1904")
    )


def load_typed_sheet(files: DataFrame, sheet: str) -> DataFrame:
    """Apply :func:`type_records` to one sheet of ``files`` and materialize the result for reuse."""
    return materialize(type_records(decode_files(files, [sheet]), sheet))


def is_valid_row() -> Column:
    return col("row_no").isNotNull() & col("reason").isNull()


def rejects(typed: DataFrame) -> DataFrame:
    """Return rejected rows with their raw cells, and file-level rejections, which have a null ``row_no``."""
    rejected = typed.where(col("reason").isNotNull())
    return rejected.select("file_id", "file_name", "sheet", "row_no", "reason", "cells")


def _to_extract_files(listing: DataFrame) -> DataFrame:
    modified_at = convert_timezone(
        None, lit("UTC"), col("modificationTime").cast("timestamp_ntz")
    )
    return listing.select(
        xxhash64("path").alias("file_id"),
        substring_index("path", "/", -1).alias("file_name"),
        lower(regexp_extract("path", r"\.([^./]+)$", 1)).alias("file_type"),
        modified_at.alias("delivered_at"),
        col("content").alias("file_bytes"),
    )


def _flat_map_files(
    files: DataFrame, decode_file: Callable[[dict], Iterator[dict]], ddl: str
) -> DataFrame:
    """Apply ``decode_file`` to every file, repartitioning only if there are too few partitions per core.

    ``decode_file`` yields batches as dicts of columns. A scalar is repeated for every row and a missing column is null.
    """
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def to_record_batch(columns: dict) -> pa.RecordBatch:
        arrays = {
            name: values
            for name, values in columns.items()
            if isinstance(values, list | pa.Array)
        }
        n_rows = max(map(len, arrays.values()), default=1)
        for field in arrow_schema:
            if field.name not in arrays:
                arrays[field.name] = pa.repeat(
                    pa.scalar(columns.get(field.name), field.type), n_rows
                )
        return pa.record_batch(arrays, schema=arrow_schema)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            to_record_batch(columns)
            for batch in batches
            for file in batch.to_pylist()
            for columns in decode_file(file)
        )

    n_partitions = files.rdd.getNumPartitions()
    n_cores = files.sparkSession.sparkContext.defaultParallelism
    if n_partitions < _MIN_SPLITS_PER_CORE * n_cores:
        files = files.repartition(max(n_partitions, n_cores), "file_id")
    return files.mapInArrow(decode, schema)


def _unknown_type_message(file_type: str | None) -> str:
    return f"Unknown file type {file_type!r}: expected {XLSX!r} or {CSV!r}."


class _SheetLoadError(Exception):
    """Raised when a sheet can't be loaded from a file. The arguments are ``(outcome, reason)``."""


def _parse_file(file: dict) -> Workbook | pa.ListArray:
    if file["file_type"] not in FILE_TYPES:
        raise _SheetLoadError("unknown_type", _unknown_type_message(file["file_type"]))
    if not file["file_bytes"]:
        raise _SheetLoadError("unreadable", "The file is empty.")
    try:
        return (
            Workbook(file["file_bytes"])
            if file["file_type"] == XLSX
            else parse_csv_records(file["file_bytes"])
        )
    except READ_ERRORS as error:
        raise _SheetLoadError(
            "unreadable", f"Not a readable {file['file_type']} file: {error}"
        ) from error


def _iter_sheet_rows(opened: Workbook | pa.ListArray, sheet: str) -> Iterator[dict]:
    """Yield batches of a sheet's rows with cells in schema order. CSV files contain only the jobs sheet."""
    if isinstance(opened, Workbook):
        header, rows = _read_header_and_rows(
            opened, None if sheet == JOBS else TIME_LOG_SHEET
        )
        positions = _locate_columns(header, sheet)
        projected_rows = (
            (row_no, [cells.get(position, (" ", None)) for position in positions])
            for row_no, cells in rows
            if any(position in cells for position in positions)
        )
        yield from (
            _workbook_rows_to_columns(opened, batch)
            for batch in batched(projected_rows, _ROWS_PER_BATCH)
        )
    elif sheet == JOBS:
        yield from _iter_csv_rows(
            opened,
            _locate_columns(enumerate(opened[0].as_py()), sheet),
            np.arange(len(opened)) > 0,
        )


def _iter_file_records(
    file: dict, sheets: Sequence[str | None], records_of: Callable = _iter_sheet_rows
) -> Iterator[dict]:
    opened = None
    for sheet in sheets:
        metadata = {name: file[name] for name in _FILE_COLUMNS} | {"sheet": sheet}
        outcome, reason = STATUS_READ, None
        try:
            opened = opened or _parse_file(file)
            yield from (metadata | columns for columns in records_of(opened, sheet))
        except _SheetLoadError as error:
            outcome, reason = error.args
        has_log_sheet = isinstance(opened, Workbook) and TIME_LOG_SHEET in opened.sheets
        yield metadata | {
            "outcome": outcome,
            "reason": reason,
            "has_log_sheet": has_log_sheet,
        }


def _iter_csv_rows(
    records: pa.ListArray, positions: Sequence[int | None], row_mask: np.ndarray
) -> Iterator[dict]:
    """Yield the records in ``row_mask`` in order, projected to ``positions``. Ragged records keep all their fields."""
    offsets = records.offsets.to_numpy()[:-1]
    lengths = records.value_lengths().to_numpy()
    column_indices = np.array(
        [-1 if position is None else position for position in positions], np.int64
    )
    values = pc.if_else(pc.equal(records.values, ""), None, records.values)
    for row_indices in _split_into_batches(np.flatnonzero(row_mask)):
        is_ragged = lengths[row_indices] != lengths[0]
        null_mask = is_ragged[:, None] | (column_indices < 0)
        cells = values.take(
            pa.array(
                (offsets[row_indices, None] + column_indices).ravel(),
                mask=null_mask.ravel(),
            )
        )
        projected_rows = pa.ListArray.from_arrays(
            np.arange(len(row_indices) + 1, dtype=np.int32) * len(column_indices), cells
        )
        length_error = pc.binary_join_element_wise(
            pc.cast(lengths[row_indices], pa.string()), f"fields, not {lengths[0]}", " "
        )
        yield {
            "row_no": pa.array(row_indices + 1, pa.int32()),
            "cells": pc.if_else(is_ragged, records.take(row_indices), projected_rows),
            "kinds": TEXT * len(column_indices),
            "reason": pc.if_else(is_ragged, length_error, None),
        }


def _iter_csv_columns(file: dict) -> Iterator[dict]:
    with suppress(_SheetLoadError):
        records = _parse_file(file)
        header = records[0].values
        is_data = (records.value_lengths().to_numpy() == len(header)) & ~_equals_header(
            records
        )
        for offsets in _split_into_batches(records.offsets.to_numpy()[:-1][is_data]):
            fields = records.values.take(
                (np.arange(len(header))[:, None] + offsets).ravel()
            )
            columns = pa.ListArray.from_arrays(
                np.arange(len(header) + 1, dtype=np.int32) * len(offsets), fields
            )
            yield {"file_id": file["file_id"], "header_name": header, "fields": columns}


def _equals_header(records: pa.ListArray) -> np.ndarray:
    offsets = records.offsets.to_numpy()[:-1]
    is_header = records.value_lengths().to_numpy() == len(records[0])
    for position, name in enumerate(records[0].values):
        is_header[is_header] = pc.equal(
            records.values.take(offsets[is_header] + position), name
        ).to_numpy(zero_copy_only=False)
    return is_header


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_ROWS_PER_BATCH, len(rows), _ROWS_PER_BATCH))


def _read_header_and_rows(
    book: Workbook, sheet_name: str | None
) -> tuple[list[tuple[int, str]], Iterator[tuple[int, Cells]]]:
    """Return the ``(position, name)`` pairs in row 1 of a sheet (the first by default) and the remaining rows."""
    sheet_name = next(iter(book.sheets)) if sheet_name is None else sheet_name
    if sheet_name not in book.sheets:
        raise _SheetLoadError("no_sheet", f"There is no sheet named {sheet_name!r}.")
    rows = book.rows(sheet_name)
    first_row_no, first_cells = next(rows, (1, {}))
    return [
        (position, text)
        for position, (_, text) in first_cells.items()
        if first_row_no == 1
    ], rows


def _workbook_rows_to_columns(
    book: Workbook, rows: Sequence[tuple[int, Iterable[tuple[str, str | None]]]]
) -> dict:
    return {
        "row_no": [row_no for row_no, _ in rows],
        "cells": [[text for _, text in cells] for _, cells in rows],
        "kinds": ["".join(kind for kind, _ in cells) for _, cells in rows],
        "counts_from_1904": book.counts_from_1904,
    }


def _iter_named_cells(book: Workbook, sheet_name: str | None) -> Iterator[dict]:
    """Yield a names-only header record, then row batches. Duplicate column names are suffixed ``.1``, ``.2``, etc."""
    header, rows = _read_header_and_rows(book, sheet_name)
    names = {}
    used_names = {name for _, name in header}
    for position, name in header:
        if name in names.values():
            name = next(
                candidate
                for suffix in count(1)
                if (candidate := f"{name}.{suffix}") not in used_names
            )
        names[position] = name
        used_names.add(name)
    yield {"names": [list(names.values())]}
    named_rows = (
        (row_no, {names[pos]: cell for pos, cell in cells.items() if pos in names})
        for row_no, cells in rows
    )
    for batch in batched((row for row in named_rows if row[1]), _ROWS_PER_BATCH):
        columns = _workbook_rows_to_columns(
            book, [(row_no, cells.values()) for row_no, cells in batch]
        )
        yield columns | {"names": [list(cells) for _, cells in batch]}


def _locate_columns(header: Iterable[tuple[int, str]], sheet: str) -> list[int | None]:
    names = SHEET_SCHEMAS[sheet].names
    positions = _find_column_positions(header, names)
    if positions[names.index("job_id")] is None:
        raise _SheetLoadError("no_job_id", "The header has no job id column.")
    return positions


def _find_column_positions(
    header: Iterable[tuple[int, str]], names: Sequence[str]
) -> list[int | None]:
    """Return the header position of each column in ``names``, using the first occurrence of a duplicate name."""
    position_by_name = {
        parsing.normalize_column_name(name): position
        for position, name in reversed(list(header))
    }
    return [position_by_name.get(parsing.normalize_column_name(name)) for name in names]
