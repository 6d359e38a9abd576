"""Derive linked metadata and plain-text conversion records from WARC response records."""

import base64
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldclock.llm.batches import iter_chunk_slices
from fieldclock.llm.markup import parse_attributes, parse_page
from fieldclock.llm.warc import (
    HEADERS_TYPE,
    digest,
    read_header_fields,
    iter_record_batches,
)

DERIVED = (
    "record_id string, warc_type string, refers_to string, target_uri string, block_digest string, "
    f"source_verified boolean, headers {HEADERS_TYPE}, block binary, error string"
)

# Guard against decompression bombs: a body that decompresses beyond this limit is reported as an error.
MAX_UNPACKED_BYTES = 256 * 2**20

_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_STATUS = re.compile(rb"HTTP/\S+\s+(\d{3})\b")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]{1,8})[^\n]*\n")
_HTML_TYPES = ("text/html", "application/xhtml+xml")


class _HttpResponse(NamedTuple):
    status: int | None
    fields: list[tuple[str, str]]
    payload: bytes


def derive_records(records: DataFrame) -> DataFrame:
    """Convert the ``response`` rows of a ``(headers, block)`` DataFrame to records with the ``DERIVED`` schema.

    Each response produces a JSON ``metadata`` record with all WARC and HTTP headers, digests and, for HTML, the title,
    meta tags and links. HTML and text responses also produce a ``conversion`` record with all visible text in UTF-8,
    even if it is empty. Both reference the response in ``WARC-Refers-To`` and preserve its date and target URI.
    Record IDs are deterministic, so reruns and duplicate responses produce identical records.

    ``source_verified`` indicates whether the response's declared digests match, and is null if it declares none.
    A missing response ID is generated from the content. A block that is null, is not HTTP or cannot be decompressed
    produces only a metadata record, with ``error`` set. Other record types and columns are ignored.
    """
    schema = to_arrow_schema(StructType.fromDDL(DERIVED))

    def iter_derived_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row_slice in iter_chunk_slices(batch["block"]):
                headers = batch["headers"][row_slice]
                names, values = (
                    column.fill_null("").to_pylist()
                    for column in headers.flatten().flatten()
                )
                fields = zip(names, values, strict=True)
                counts = headers.value_lengths().fill_null(0).to_pylist()
                blocks = batch["block"][row_slice].to_pylist()
                for count, block in zip(counts, blocks, strict=True):
                    yield from _derive_from_response(
                        [next(fields) for _ in range(count)], block or b""
                    )

    source_df = records.select("headers", "block").toDF("headers", "block")
    return source_df.mapInArrow(
        lambda batches: iter_record_batches(iter_derived_records(batches), schema),
        DERIVED,
    )


def _derive_from_response(
    fields: list[tuple[str, str]], block: bytes
) -> Iterator[tuple]:
    source_headers = _headers_to_dict(fields)
    if source_headers.get("warc-type", "").lower() != "response":
        return
    response = _parse_http(block)
    target_uri = source_headers.get("warc-target-uri")
    date = source_headers.get("warc-date")
    digests = {"block": digest(block), "payload": digest(response.payload)}
    source_id = source_headers.get("warc-record-id") or _record_id(
        f"{target_uri} {date} {digests['block']}"
    )
    digest_checks = [
        source_headers[name] == digests[part]
        or _verify_digest(source_headers[name], content)
        for part, content in (("block", block), ("payload", response.payload))
        if (name := f"warc-{part}-digest") in source_headers
    ]
    verified = False if False in digest_checks else (True in digest_checks or None)

    try:
        text, html_metadata, error = *_read_body(response), None
    except (ValueError, zlib.error) as exc:
        text, html_metadata, error = None, None, str(exc)
    ids = {
        kind: _record_id(f"{kind} {source_id} {digests['block']}")
        for kind in ("metadata", "conversion")
    }
    metadata = {
        "warc_headers": fields,
        "http_status": response.status,
        "http_headers": response.fields,
        "digests": digests,
        "payload_length": len(response.payload),
        "conversion_id": None if text is None else ids["conversion"],
        "html": html_metadata,
        "error": error,
    }

    def build_record(kind: str, content_type: str, content: bytes) -> tuple:
        headers = {
            "WARC-Type": kind,
            "WARC-Record-ID": ids[kind],
            "WARC-Refers-To": source_id,
            "WARC-Target-URI": target_uri,
            "WARC-Date": date,
            "WARC-Truncated": source_headers.get("warc-truncated"),
            "WARC-Block-Digest": digest(content),
            "WARC-Source-Payload-Digest": source_headers.get(
                "warc-payload-digest", digests["payload"]
            ),
            "Content-Type": content_type,
            "Content-Length": str(len(content)),
        }
        header_pairs = [field for field in headers.items() if field[1] is not None]
        return (
            ids[kind],
            kind,
            source_id,
            target_uri,
            headers["WARC-Block-Digest"],
            verified,
            header_pairs,
            content,
            error,
        )

    yield build_record("metadata", "application/json", json.dumps(metadata).encode())
    if text is not None:
        yield build_record(
            "conversion", "text/plain; charset=utf-8", text.encode(errors="replace")
        )


def _parse_http(block: bytes) -> _HttpResponse:
    stream = io.BytesIO(block)
    if not (status_match := _STATUS.match(stream.readline())):
        return _HttpResponse(None, [], block)
    return _HttpResponse(
        int(status_match[1]), read_header_fields(stream), stream.read()
    )


def _read_body(response: _HttpResponse) -> tuple[str | None, dict | None]:
    """Return the body text and HTML metadata, each None if it does not apply to the content type."""
    if response.status is None:
        raise ValueError("not an HTTP response")
    headers = _headers_to_dict(response.fields)
    media_type = headers.get("content-type", "").partition(";")[0].strip().lower()
    if (
        media_type
        and media_type not in _HTML_TYPES
        and not media_type.startswith("text/")
    ):
        return None, None
    body = (
        _decode_chunked(response.payload)
        if "chunked" in headers.get("transfer-encoding", "").lower()
        else response.payload
    )
    body = _decompress_body(body, headers.get("content-encoding", "").lower())
    if not media_type and not body.lstrip().startswith(b"<"):
        return None, None
    text = _decode_body(body, headers.get("content-type", ""))
    if media_type and media_type not in _HTML_TYPES:
        return text, None
    page = parse_page(text)
    links = [
        anchor["href"]
        for anchor in map(parse_attributes, page.anchors)
        if "href" in anchor
    ]
    html_metadata = {
        "title": page.title,
        "meta": list(map(parse_attributes, page.metas)),
        "links": links,
    }
    return "\n".join(line.text for line in page.lines), html_metadata


def _decode_chunked(payload: bytes) -> bytes:
    """Decode chunked transfer encoding. Some crawlers decode the body but keep the header; return those unchanged."""
    chunks, position = [], 0
    while (chunk_header := _CHUNK_SIZE.match(payload, position)) and (
        size := int(chunk_header[1], 16)
    ):
        position = chunk_header.end() + size
        chunks.append(payload[chunk_header.end() : position])
    return b"".join(chunks) if chunks or chunk_header else payload


def _decompress_body(body: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity") or not body:
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unsupported content encoding {encoding}")
    has_header = encoding != "deflate" or (
        body[0] & 15 == 8 and int.from_bytes(body[:2]) % 31 == 0
    )
    decompressed = zlib.decompressobj(47 if has_header else -15).decompress(
        body, MAX_UNPACKED_BYTES + 1
    )
    if len(decompressed) > MAX_UNPACKED_BYTES:
        raise ValueError(f"the body unpacks to more than {MAX_UNPACKED_BYTES} bytes")
    return decompressed


def _decode_body(body: bytes, content_type: str) -> str:
    """Decode using the Content-Type charset, falling back to the charset declared in the page, then UTF-8."""
    for declaration in (content_type.encode(), body[:2048]):
        if charset_match := _CHARSET.search(declaration):
            try:
                return body.decode(charset_match[1].decode(), errors="replace")
            except (LookupError, ValueError):
                continue
    return body.decode(errors="replace")


def _verify_digest(declared_digest: str, content: bytes) -> bool | None:
    """Check a base32 or hex ``algorithm:value`` digest against ``content``. Return None for an unknown algorithm."""
    algorithm, _, expected = declared_digest.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return expected.rstrip("=") in (
        actual.hex(),
        base64.b32encode(actual).decode().lower().rstrip("="),
    )


def _headers_to_dict(fields: list[tuple[str, str]]) -> dict[str, str]:
    return {name.lower(): value for name, value in reversed(fields)}


def _record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"
