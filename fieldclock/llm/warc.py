"""Read and write web archives (WARC, ISO 28500) as DataFrames of records.

Each record has ``headers``, a list of ``(name, value)`` pairs in their stored order, and ``block``, the content.
"""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat, get, lit, transform
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

HEADERS_TYPE = "array<struct<name:string,value:string>>"
RECORD_SCHEMA = (
    f"archive string, record_no int, headers {HEADERS_TYPE}, block binary, error string"
)

_BATCH_BYTES = 4 * 2**20
_MAX_HEADER_LINE_BYTES = 2**20


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read records from ``.warc`` and ``.warc.gz`` files under ``path``. Each file (max 2 GB) is read by one task."""
    files = spark.read.load(
        path,
        "binaryFile",
        pathGlobFilter="*.{warc,wet,wat,txt}{,.gz}",
        recursiveFileLookup=True,
    )
    return parse_archives(files.withColumnRenamed("path", "archive"))


def parse_archives(files: DataFrame) -> DataFrame:
    """Parse each ``(archive, content)`` row, plain or gzipped, into ``RECORD_SCHEMA`` records numbered from 0.

    Null or empty content yields no records. Corrupt data yields a row with ``error`` set and a null block, and parsing
    resumes at the next record that can be found.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for name, content in zip(
                batch["archive"].to_pylist(), batch["content"], strict=True
            ):
                for record_no, record in enumerate(
                    _parse_archive(content.as_py() or b"")
                ):
                    yield name, record_no, *record

    archives = files.select(col("archive").cast("string"), "content").toDF(
        "archive", "content"
    )
    return archives.mapInArrow(
        lambda batches: iter_record_batches(iter_records(batches), schema),
        RECORD_SCHEMA,
    )


def write_archives(records: DataFrame, path: str) -> None:
    """Write records to a new directory as one gzipped archive per partition. Blocks must be UTF-8 text."""
    serialized = records.where(col("block").isNotNull()).select(
        _serialize_without_terminator().cast("string")
    )
    serialized.write.text(path, compression="gzip", lineSep="\r\n\r\n")


def serialize_record() -> Column:
    """Serialize a record to WARC format, including the record terminator."""
    return concat(_serialize_without_terminator(), lit(b"\r\n\r\n"))


def header(name: str, headers_col: str = "headers") -> Column:
    """Return the first value of the header ``name`` (case-insensitive), or null if it is missing."""
    return get(F.filter(headers_col, lambda field: field["name"].ilike(name)), 0)[
        "value"
    ]


def digest(content: bytes, algorithm: str = "sha1") -> str:
    """Return the digest of ``content`` in the conventional WARC format, ``<algorithm>:<base32 digest>``."""
    return f"{algorithm}:{base64.b32encode(hashlib.new(algorithm, content).digest()).decode()}"


def read_header_fields(stream: BinaryIO) -> list[tuple[str, str]]:
    """Read header fields up to the next blank line. A line with leading whitespace continues the previous field."""
    fields = []
    while (
        line := stream.readline(_MAX_HEADER_LINE_BYTES)
        .rstrip(b"\r\n")
        .decode(errors="replace")
    ):
        if fields and line[0] in " \t":
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
        else:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip()))
    return fields


def iter_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches with a few megabytes of block data each."""
    buffer = []
    buffer_bytes = 0
    block_index = schema.get_field_index("block")
    for row in rows:
        buffer.append(row)
        buffer_bytes += 1024 + len(row[block_index] or b"")
        if buffer_bytes > _BATCH_BYTES:
            yield pa.record_batch(
                list(map(list, zip(*buffer, strict=True))), schema=schema
            )
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(map(list, zip(*buffer, strict=True))), schema=schema)


def _serialize_without_terminator() -> Column:
    lines = transform(
        "headers",
        lambda field: concat(field["name"], lit(": "), field["value"], lit("\r\n")),
    )
    header_text = concat(lit("WARC/1.1\r\n"), array_join(lines, ""), lit("\r\n"))
    return concat(header_text.cast("binary"), "block")


def _parse_archive(content: bytes) -> Iterator[tuple]:
    """Yield ``(headers, block, error)`` for each record. Gzipped archives are decompressed incrementally."""
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    in_sync = True
    try:
        while line := stream.readline(_MAX_HEADER_LINE_BYTES):
            if line.startswith(b"WARC/"):
                record = _parse_record(stream)
                in_sync = record[2] is None
                yield record
            elif line.strip() and in_sync:
                in_sync = False
                yield [], None, "bytes outside any record"
    except (EOFError, OSError, zlib.error):
        yield [], None, "damaged gzip stream"


def _parse_record(stream: BinaryIO) -> tuple:
    fields = read_header_fields(stream)
    content_length = next(
        (value for name, value in fields if name.lower() == "content-length"), ""
    )
    if not (
        content_length.isascii()
        and content_length.isdigit()
        and len(content_length) < 20
    ):
        return fields, None, "no valid Content-Length"
    # Read in chunks, since a corrupt Content-Length may far exceed the available data.
    remaining_bytes, chunks = int(content_length), []
    while remaining_bytes and (
        chunk := stream.read(min(remaining_bytes, _BATCH_BYTES))
    ):
        chunks.append(chunk)
        remaining_bytes -= len(chunk)
    return (
        (fields, None, "record cut short")
        if remaining_bytes
        else (fields, b"".join(chunks), None)
    )
