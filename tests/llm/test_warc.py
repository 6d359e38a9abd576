"""Tests for WARC archives and derived records. All responses, including the malformed ones, are synthetic."""

import base64
import gzip
import hashlib
import json
import zlib

from fieldclock.llm import warc, warc_derivatives
from fieldclock.llm.warc_derivatives import derive_records
from tests.llm.corpora import documents

ARCHIVE_SCHEMA = "archive string, content binary"
HTML_CONTENT_TYPE = b"Content-Type: text/html"
PAGE = '<title>T &amp; U</title><meta name=robots content="all"><script>x</script><p>café <a href="/b">next</a><p>end'


def sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def http(body: bytes, *headers: bytes) -> bytes:
    return b"\r\n".join([b"HTTP/1.1 200 OK", *headers, b"", body])


def record(
    name: str, block: bytes, warc_type: str = "response", extra: str = ""
) -> bytes:
    header = (
        f"WARC/1.0\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: <urn:test:{name}>\r\nWARC-Date: 2025-01-02T03:04:05Z\r\n"
        f"WARC-Target-URI: http://site.example/{name}\r\n{extra}content-length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def test_derived_records_reference_source_response_and_round_trip(spark, tmp_path):
    block = http(
        PAGE.encode(),
        HTML_CONTENT_TYPE,
        b"X-Twice: 1",
        b"X-Twice: 2",
        b"X-Folded: a\r\n\tb",
    )
    digest_header = f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}\r\n"
    records = [
        record("info", b"x", "warcinfo"),
        record("page", block, extra=digest_header),
        record("q", b"GET", "request"),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "crawl.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))
    )

    derived_df = derive_records(warc.read_archives(spark, str(tmp_path / "in")))
    metadata, conversion = derived_df.collect()
    assert (conversion.warc_type, conversion.block.decode()) == (
        "conversion",
        "café next\nend",
    )
    for row in (metadata, conversion):
        headers = dict(row.headers)
        assert (headers["WARC-Refers-To"], headers["WARC-Date"]) == (
            "<urn:test:page>",
            "2025-01-02T03:04:05Z",
        )
        assert (headers["WARC-Block-Digest"], headers["Content-Length"]) == (
            sha1(row.block),
            str(len(row.block)),
        )
        assert (
            headers["WARC-Source-Payload-Digest"] == sha1(PAGE.encode())
            and row.source_verified
        )
    parsed_metadata = json.loads(metadata.block)
    assert (
        parsed_metadata["conversion_id"] == conversion.record_id != metadata.record_id
    )
    assert parsed_metadata["html"] == {
        "title": "T & U",
        "meta": [{"name": "robots", "content": "all"}],
        "links": ["/b"],
    }
    assert parsed_metadata["http_headers"][1:] == [
        ["X-Twice", "1"],
        ["X-Twice", "2"],
        ["X-Folded", "a b"],
    ]
    assert digest_header.strip().split(": ") in parsed_metadata["warc_headers"]

    warc.write_archives(derived_df, str(tmp_path / "out"))
    reloaded_df = warc.read_archives(spark, str(tmp_path / "out"))
    assert (
        reloaded_df.select("headers", "block").collect()
        == derived_df.select("headers", "block").collect()
    )
    assert {
        row[0] for row in reloaded_df.select(warc.header("warc-refers-to")).collect()
    } == {"<urn:test:page>"}


def test_handles_content_types_encodings_and_invalid_bodies(spark, monkeypatch):
    monkeypatch.setattr(warc_derivatives, "MAX_UNPACKED_BYTES", 1_000)
    valid_cases = {
        "latin": (
            http(b"<p>caf\xe9", HTML_CONTENT_TYPE + b"; charset=ISO-8859-1"),
            "café",
        ),
        "meta": (
            http(
                b"<meta charset='cp1252'>\x80",
                HTML_CONTENT_TYPE + b"; charset=nonsense",
            ),
            "€",
        ),
        "chunked": (
            http(
                b"4\r\n<p>a\r\n2;x\r\nbc\r\n0\r\n\r\n",
                HTML_CONTENT_TYPE,
                b"Transfer-Encoding: chunked",
            ),
            "abc",
        ),
        "gzip": (
            http(
                gzip.compress(b"<p>zipped"),
                HTML_CONTENT_TYPE,
                b"Content-Encoding: gzip",
            ),
            "zipped",
        ),
        "deflate": (
            http(
                zlib.compress(b"<p>bare", wbits=-15),
                HTML_CONTENT_TYPE,
                b"Content-Encoding: deflate",
            ),
            "bare",
        ),
        "plain": (
            http(b"<p> WARC/1.0\r\n\r\n", b"Content-Type: text/plain"),
            "<p> WARC/1.0\r\n\r\n",
        ),
        "empty": (http(b"", HTML_CONTENT_TYPE), ""),
        "long": (http(b"<p>" + b"x" * 5_000_000), "x" * 5_000_000),
    }
    invalid_blocks = {
        "bomb": http(
            gzip.compress(bytes(5_000)), HTML_CONTENT_TYPE, b"Content-Encoding: gzip"
        ),
        "torn": http(b"not gzip", HTML_CONTENT_TYPE, b"Content-Encoding: gzip"),
        "dns": b"no HTTP at all",
    }
    blocks = {name: block for name, (block, _) in valid_cases.items()} | invalid_blocks
    content = b"".join(record(*item) for item in blocks.items())
    content += 2 * record(
        "image",
        http(b"GIF", b"Content-Type: image/gif"),
        extra="WARC-Payload-Digest: sha1:AAAA\r\n",
    )
    rows = derive_records(
        warc.parse_archives(documents(spark, [("a", content)], ARCHIVE_SCHEMA))
    ).collect()

    def get_record_names(predicate) -> list[str]:
        return [row.target_uri.rpartition("/")[2] for row in rows if predicate(row)]

    assert get_record_names(lambda row: row.warc_type == "metadata") == [
        *blocks,
        "image",
        "image",
    ]
    assert [row.block.decode() for row in rows if row.warc_type == "conversion"] == [
        text for _, text in valid_cases.values()
    ]
    assert get_record_names(lambda row: row.error) == list(invalid_blocks)
    assert [row.source_verified for row in rows if row.source_verified is not None] == [
        False,
        False,
    ]
    assert rows[-1] == rows[-2]


def test_parser_reports_corrupt_records_and_continues(spark):
    valid_record = record("good", b"block")
    archives = {
        "noise": (
            b"junk\r\nmore\r\n" + valid_record,
            ["bytes outside any record", None],
        ),
        "length": (
            b"WARC/1.0\r\nContent-Length: many\r\n\r\nlost\r\n" + valid_record,
            ["no valid Content-Length", None],
        ),
        "short": (
            valid_record + valid_record.replace(b": 5", b": 99999999999999"),
            [None, "record cut short"],
        ),
        "gzip": (
            gzip.compress(valid_record) + gzip.compress(valid_record)[:30],
            [None, "damaged gzip stream"],
        ),
        "empty": (b"", []),
        None: (None, []),
    }
    archives_df = documents(
        spark,
        [(name, content) for name, (content, _) in archives.items()],
        ARCHIVE_SCHEMA,
    )
    rows = warc.parse_archives(archives_df).orderBy("record_no").collect()
    for name, (_, expected_errors) in archives.items():
        assert [row.error for row in rows if row.archive == name] == expected_errors


def test_handles_null_fields_and_empty_input(spark):
    schema = f"headers {warc.HEADERS_TYPE}, block binary"
    rows = [(None, b"x"), ([("WARC-Type", "response"), (None, None), None], None)]
    (derived,) = derive_records(documents(spark, rows, schema)).collect()
    assert (derived.warc_type, derived.target_uri, derived.error) == (
        "metadata",
        None,
        "not an HTTP response",
    )
    assert derived.refers_to.startswith("<urn:uuid:")
    assert derive_records(documents(spark, [], schema)).collect() == []
