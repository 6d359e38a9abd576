"""Extract the main text of web pages by removing the boilerplate lines they share with neighbouring pages.

Pages with similar URL paths come from the same template. Each page is aligned with its partners, the two nearest pages
on its host that aren't near-duplicates of it, using the longest common subsequence (LCS) of their lines. Lines shared
with both partners are removed. Adverts and comments vary between pages, and neighbouring articles may contain the same
quotation, so those cases are classified from the page's own markup.

An outline is the sequence of a page's line hashes.
"""

import zlib
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    inline,
    lead,
    least,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    spark_partition_id,
    struct,
    udf,
)
from xxhash import xxh3_64_intdigest

from fieldclock.llm.batches import CHUNK_BYTES, to_python_strings, iter_text_chunks
from fieldclock.llm.markup import parse_page
from fieldclock.llm.page_layout import ARTICLE, FURNITURE, classify_lines
from fieldclock.llm.scratch import Scratch, materialize
from fieldclock.operators.ordering import with_rank

PARTNERS = 2
# Number of candidates on each side of a page in path order. Any number of near-duplicates may be skipped to find them.
_REACH = 2
# A candidate sharing more than this fraction of a page's content is a near-duplicate and can't identify the template.
_COPY_SHARE = 0.9
# Fan-out of the block hierarchy: the number of consecutive paths or child blocks per block.
_BLOCK_PARTS = 32

# The key includes the digest because rows with the same URL may differ in content, and so in their near-duplicates.
_VERSION = ["host", "path", "digest"]
_OUTLINE = "host string, path string, digest long, lines array<int>, weights array<int>"

_URL = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Tracking query parameters, which identify the traffic source and don't affect page content.
_TRACKING = r"(?:^|&)(?:utm_\w+|ref|fbclid|gclid)=[^&]*"


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text``, one block per line, for each ``(page_id, url, html)`` row.

    ``n_lines`` counts the page's visible lines, ``n_shared`` counts those removed by differencing, and ``partner_path``
    is the path of the nearest partner. Null HTML is treated as empty, and a page without main text yields an empty
    string. A page with no host or no partner is classified from its markup alone. Rows with the same URL, identical or
    not, are never each other's partners, and one of them represents the URL as a partner for other pages. Other input
    columns are ignored.
    """
    keyed_pages = pages.select("page_id", "url", "html", *_parse_host_and_path()).toDF(
        "page_id", "url", "text", "host", "path"
    )
    id_schema = (
        f"page_id {keyed_pages.schema['page_id'].dataType.simpleString()}, url string"
    )
    with Scratch(pages.sparkSession) as scratch:
        pages_with_host = keyed_pages.filter("host != ''").select(
            "host", "path", "text"
        )
        versions = scratch.store(
            pages_with_host.mapInArrow(_build_outlines, _OUTLINE).dropDuplicates(
                _VERSION
            )
        )
        candidates = materialize(_find_candidates(versions, scratch))
    compressed_schema = (
        f"{id_schema}, host string, path string, digest long, roles binary, text binary"
    )
    joined = keyed_pages.mapInArrow(_compress_pages, compressed_schema).join(
        candidates, _VERSION, "left"
    )
    return joined.mapInArrow(
        _remove_boilerplate,
        f"{id_schema}, text string, n_lines int, n_shared int, partner_path string",
    )


def longest_common_subsequence(a: Sequence[int], b: Sequence[int]) -> list[int]:
    """Return the indices in ``a`` of a longest common subsequence of ``a`` and ``b``.

    Uses the bit-parallel algorithm of Crochemore et al. (2001), where each dynamic programming row is an integer with
    one bit per element of ``a``. To bound memory, long inputs are first split where the optimal alignment crosses the
    midpoint of ``b`` (Hirschberg, 1975).
    """
    common = set(a) & set(b)
    indices = [index for index, element in enumerate(a) if element in common]
    a, b = [a[index] for index in indices], [
        element for element in b if element in common
    ]
    if a == b:
        return indices
    if len(a) * len(b) > 2**26 and len(b) > 1:
        middle = len(b) // 2
        forward = _lcs_prefix_lengths(a, b[:middle])
        backward = _lcs_prefix_lengths(a[::-1], b[: middle - 1 : -1])
        split = max(range(len(a) + 1), key=lambda i: forward[i] + backward[len(a) - i])
        head = longest_common_subsequence(a[:split], b[:middle])
        tail = longest_common_subsequence(a[split:], b[middle:])
        return [indices[i] for i in head] + [indices[split + i] for i in tail]

    rows, matched, i = [(1 << len(a)) - 1, *_iter_lcs_rows(a, b)], [], len(a)
    for j in range(len(b), 0, -1):
        i = (~rows[j] & ((1 << i) - 1)).bit_length()
        if i and rows[j - 1] >> (i - 1) & 1:
            i -= 1
            matched.append(indices[i])
    return matched[::-1]


def _iter_lcs_rows(a: Sequence[int], b: Sequence[int]) -> Iterator[int]:
    """Yield one bit vector per element of ``b``, where bit ``i`` is 0 if ``a[i]`` extends the LCS."""
    indices_by_element: dict[int, list[int]] = {}
    for index, element in enumerate(a):
        indices_by_element.setdefault(element, []).append(index)
    frequent_masks = {
        element: sum(1 << index for index in indices)
        for element, indices in indices_by_element.items()
        if len(indices) > 16
    }
    row = full_mask = (1 << len(a)) - 1
    for element in b:
        matches = row & (
            frequent_masks.get(element)
            or sum(1 << index for index in indices_by_element.get(element, ()))
        )
        row = ((row + matches) | (row - matches)) & full_mask
        yield row


def _lcs_prefix_lengths(a: Sequence[int], b: Sequence[int]) -> list[int]:
    """Return the LCS length between ``b`` and each prefix of ``a``."""
    last_row = (1 << len(a)) - 1
    for row in _iter_lcs_rows(a, b):
        last_row = row
    lengths = [0]
    for bit in reversed(f"{last_row:0{len(a)}b}"):
        lengths.append(lengths[-1] + (bit == "0"))
    return lengths


def _parse_host_and_path() -> list[Column]:
    """Parse ``url`` into a lowercase host and a path that includes any non-tracking query parameters."""
    host, path, query = (
        regexp_extract(coalesce("url", lit("")), _URL, group) for group in (1, 2, 3)
    )
    return [
        lower(host),
        concat_ws("?", path, nullif(regexp_replace(query, _TRACKING, ""), lit(""))),
    ]


def _find_candidates(versions: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``(host, path, digest, candidates)`` with the nearest outlines on each side, excluding near-duplicates."""
    path_outlines = scratch.store(
        versions.groupBy("host", "path").agg(F.min("lines").alias("lines"))
    )
    adjacent = versions.join(
        _find_adjacent_paths(path_outlines, scratch), ["host", "path"]
    )
    has_duplicate = udf(_has_near_duplicate, "boolean", useArrow=False)(
        "lines", "weights", "candidates.lines"
    )
    flagged = scratch.store(adjacent.withColumn("meets_copy", has_duplicate))
    resolved = flagged.filter("not meets_copy").select(*_VERSION, "candidates")
    unresolved = flagged.filter("meets_copy")
    if unresolved.isEmpty():
        return resolved
    host_outlines = path_outlines.join(
        unresolved.select("host").distinct(), "host", "semi"
    )
    return resolved.union(
        _find_distant_candidates(unresolved, scratch.store(host_outlines), scratch)
    )


def _find_adjacent_paths(outlines: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``(host, path, candidates)`` with the outlines immediately before and after each path within its host.

    The crawl may be heavily skewed towards one host, so paths are range-partitioned evenly. Only the few rows at each
    partition boundary are then windowed by host alone, to find their neighbours in adjacent partitions.
    """

    def with_candidates(df: DataFrame, *partition_cols: str) -> DataFrame:
        path_window = Window.partitionBy(*partition_cols).orderBy("path")
        offsets = [offset for offset in range(-_REACH, _REACH + 1) if offset]
        neighbours = [
            lead(struct("path", "lines"), offset).over(path_window)
            for offset in offsets
        ]
        return df.withColumn("candidates", array_compact(array(*neighbours)))

    partitioned = scratch.store(
        outlines.repartitionByRange("host", "path").withColumn(
            "slice", spark_partition_id()
        )
    )
    partition_window = Window.partitionBy("slice", "host")
    row_number = F.row_number().over(partition_window.orderBy("path"))
    with_depth = partitioned.withColumn(
        "depth", least(row_number, count("*").over(partition_window) + 1 - row_number)
    )
    interior = with_candidates(with_depth, "slice", "host").filter(
        col("depth") > _REACH
    )
    boundary = with_candidates(
        with_depth.filter(col("depth") <= 2 * _REACH), "host"
    ).filter(col("depth") <= _REACH)
    return interior.union(boundary).select("host", "path", "candidates")


def _find_distant_candidates(
    pages: DataFrame, outlines: DataFrame, scratch: Scratch
) -> DataFrame:
    """Find candidates for ``pages`` at any distance with a top-down search of their host's block hierarchy.

    A block is pruned if the lines common to all its pages already form a near-duplicate, so a long run of
    near-duplicates needs few alignments. It is also pruned if enough nearer blocks are guaranteed to contain a
    candidate.
    """
    ranked = with_rank(outlines, ["host"], ["path"])
    indexed = scratch.store(
        ranked.select("host", "path", "lines", (col("rank_no") - 1).alias("place"))
    )
    searches = pages.join(indexed.drop("lines"), ["host", "path"]).withColumn(
        "side", explode(lit([-1, 1]))
    )
    search_cols = [*_VERSION, "lines", "weights", "place", "side"]
    frontier = searches.select(*search_cols, lit(0).cast("long").alias("block"))

    distance_window = Window.partitionBy(*_VERSION, "side").orderBy(
        col("side") * col("block")
    )
    n_nearer = count_if("is_sure").over(
        distance_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    for part_size, blocks in reversed(_build_block_hierarchy(indexed, scratch).items()):
        select_parts_udf = udf(
            partial(_select_candidate_parts, part_size),
            "array<struct<block:long,is_sure:boolean>>",
            useArrow=False,
        )
        joined = frontier.join(blocks, ["host", "block"])
        parts = joined.select(
            *search_cols,
            inline(select_parts_udf("lines", "weights", "place", "side", "parts")),
        )
        frontier = scratch.store(
            parts.withColumn("n_nearer", n_nearer).filter(col("n_nearer") < _REACH)
        )

    outline_lookup = indexed.select(
        "host", col("place").alias("block"), struct("path", "lines").alias("other")
    )
    grouped = frontier.join(outline_lookup, ["host", "block"]).groupBy(*_VERSION)
    return grouped.agg(sort_array(collect_list("other")).alias("candidates"))


def _build_block_hierarchy(
    indexed: DataFrame, scratch: Scratch
) -> dict[int, DataFrame]:
    """Build one ``(host, block, parts)`` DataFrame per level, keyed by paths per part, up to one root block per host.

    A part's ``core`` is a common subsequence of all its outlines, and ``first`` is its first outline.
    """
    max_index = indexed.agg(F.max("place")).first()[0]
    part_size = 1
    levels = {}
    parts = indexed.select("host", "place", "lines", "lines").toDF(
        "host", "number", "core", "first"
    )
    while part_size <= max_index:
        grouped = parts.groupBy(
            "host", expr(f"number div {_BLOCK_PARTS}").alias("block")
        )
        blocks = grouped.agg(
            sort_array(collect_list(struct("number", "core", "first"))).alias("parts")
        )
        levels[part_size] = blocks = scratch.store(blocks)
        common_lines = udf(_common_outline_lines, "array<int>", useArrow=False)(
            "parts.core"
        )
        parts = blocks.select(
            "host", "block", common_lines, col("parts")[0]["first"]
        ).toDF(*parts.columns)
        part_size *= _BLOCK_PARTS
    return levels


def _common_outline_lines(outlines: list[list[int]]) -> list[int]:
    return reduce(
        lambda acc, lines: [
            acc[index] for index in longest_common_subsequence(acc, lines)
        ],
        outlines,
    )


def _select_candidate_parts(
    part_size: int,
    lines: list[int],
    weights: list[int],
    place: int,
    side: int,
    parts: list[Row],
) -> list[tuple[int, bool]]:
    """Return the nearest parts on one ``side`` of ``place`` that may contain a candidate, flagging those known to."""
    selected, n_guaranteed = [], 0
    for part in parts[::side]:
        start = part.number * part_size
        farthest = start if side < 0 else start + part_size - 1
        if side * (farthest - place) > 0 and not _is_near_duplicate(
            lines, weights, part.core
        ):
            is_guaranteed = side * (start - place) > 0 and not _is_near_duplicate(
                lines, weights, part.first
            )
            selected.append((part.number, is_guaranteed))
            n_guaranteed += is_guaranteed
        if n_guaranteed == _REACH:
            break
    return selected


def _has_near_duplicate(
    lines: list[int], weights: list[int], others: list[list[int]]
) -> bool:
    return any(_is_near_duplicate(lines, weights, other) for other in others)


def _is_near_duplicate(
    lines: list[int], weights: list[int], other_lines: list[int]
) -> bool:
    """Check whether the weighted LCS exceeds the threshold. A set-overlap prefilter skips alignment for most pages."""
    threshold = _COPY_SHARE * sum(weights)
    other_hashes = set(other_lines)
    if (
        sum(
            weight
            for line, weight in zip(lines, weights, strict=True)
            if line in other_hashes
        )
        <= threshold
    ):
        return False
    return (
        sum(weights[index] for index in longest_common_subsequence(lines, other_lines))
        > threshold
    )


def _line_hashes(lines: Sequence[str]) -> list[int]:
    return [zlib.crc32(line.encode()) - 2**31 for line in lines]


def _parse_pages(html: pa.Array) -> Iterator[tuple[list[str], bytes, int]]:
    """Yield each page's lines, their roles, and a digest of both."""
    for page in map(parse_page, to_python_strings(html)):
        lines = [line.text for line in page.lines]
        roles = bytes(classify_lines(page))
        yield lines, roles, xxh3_64_intdigest(roles + "\n".join(lines).encode()) - 2**63


def _build_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_chunks(batches, 8 * CHUNK_BYTES):
        digests, hashes, weights = [], [], []
        for lines, roles, digest in _parse_pages(batch["text"]):
            digests.append(digest)
            hashes.append(_line_hashes(lines))
            weights.append(
                [
                    len(line) * (role != FURNITURE)
                    for line, role in zip(lines, roles, strict=True)
                ]
            )
        outlines = batch.drop_columns("text").append_column(
            "digest", pa.array(digests, pa.int64())
        )
        for name, values in (("lines", hashes), ("weights", weights)):
            outlines = outlines.append_column(
                name, pa.array(values, pa.list_(pa.int32()))
            )
        yield outlines.filter(pa.array(map(bool, hashes)))


def _compress_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each page's HTML with its lines and their roles. Lines are compressed as they dominate shuffle size."""
    for batch in iter_text_chunks(batches, 8 * CHUNK_BYTES):
        digests, roles, texts = [], [], []
        for lines, page_roles, digest in _parse_pages(batch["text"]):
            digests.append(digest)
            roles.append(page_roles)
            texts.append(
                zlib.compress("".join(f"{line}\n" for line in lines).encode(), 1)
            )
        keyed = batch.drop_columns("text").append_column(
            "digest", pa.array(digests, pa.int64())
        )
        yield keyed.append_column("roles", pa.array(roles)).append_column(
            "text", pa.array(texts)
        )


def _remove_boilerplate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = {
        "text": pa.string(),
        "n_lines": pa.int32(),
        "n_shared": pa.int32(),
        "partner_path": pa.string(),
    }
    for batch in iter_text_chunks(batches):
        results = map(
            _extract_page_text,
            *(
                batch[name].to_pylist()
                for name in ("path", "roles", "text", "candidates")
            ),
        )
        columns = dict(
            zip(
                fields,
                map(pa.array, zip(*results, strict=True), fields.values()),
                strict=True,
            )
        )
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], **columns}
        )


def _extract_page_text(
    path: str, roles: bytes, packed: bytes, candidates: list[dict] | None
) -> tuple:
    lines = zlib.decompress(packed).decode().split("\n")[:-1]
    hashes = _line_hashes(lines)
    nearest = sorted(
        candidates or [], key=lambda other: -len(commonprefix([path, other["path"]]))
    )[:PARTNERS]
    partner_matches = {
        other["path"]: set(longest_common_subsequence(hashes, other["lines"]))
        for other in nearest
    }
    common_indices = (
        set.intersection(*partner_matches.values()) if partner_matches else set()
    )
    template_indices = {index for index in common_indices if roles[index] != ARTICLE}
    content_lines = (
        line
        for index, line in enumerate(lines)
        if index not in template_indices and roles[index] != FURNITURE
    )
    return (
        "\n".join(content_lines),
        len(lines),
        len(template_indices),
        next(iter(partner_matches), None),
    )
