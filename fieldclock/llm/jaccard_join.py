"""Group near-duplicate documents with an exact, size-aware Jaccard similarity join on word shingles.

The join uses prefix filtering. With shingles sorted by ascending frequency, two sets that meet the threshold share at
least two shingles in their prefixes, or *signatures*. Candidate pairs are generated in two ways (Deng, Tao and Li,
2018): light sets, which have short signatures, are joined with each other on their two-shingle subsets; heavy sets
scan the posting list of each of their shingles. The size boundary between the two minimises the estimated cost.
Candidates are then verified against the full sets.

Three optimisations keep the cost near linear. Identical sets are deduplicated before the join. Sets with too many
exclusive shingles to match any other set are pruned, as are postings whose list has no set small enough to match.
Members of a long posting list are first compared with a single leader, so the join can skip pairs already known to be
connected. None of these changes the connected components. Shingles are 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from fieldclock.llm.batches import (
    CHUNK_BYTES,
    lengths_to_offsets,
    changes,
    to_list_array,
    iter_text_chunks,
)
from fieldclock.llm.components import connected_components
from fieldclock.llm.documents import (
    ROW_KEY,
    join_results,
    select_unique_by_keys,
    row_key,
)
from fieldclock.llm.hashing import ngram_hashes
from fieldclock.llm.scratch import Scratch, materialize
from fieldclock.llm.tiles import replicate_to_tiles, tile_count
from fieldclock.llm.units import split_words

# Caps the number of two-shingle subsets per light set at 8,128.
_MAX_LIGHT_SIGNATURE_LENGTH = 128
_SKETCH_COLUMNS = [f"sketch_{word}" for word in range(4)]
_SET_COLUMNS = ["node", "group", "size", "n_shared", *_SKETCH_COLUMNS]


@dataclass(frozen=True)
class JoinSettings:
    """Sets of ``shingle_words``-word shingles match if their Jaccard similarity is at least ``min_percent`` percent.

    The other settings affect performance only. Posting lists longer than ``crowd`` are assigned a leader. Each task
    compares about ``tile_size`` by ``tile_size`` sets. ``boundary`` is the maximum signature length of a light set; by
    default it is chosen to minimise the estimated cost.
    """

    shingle_words: int = 5
    min_percent: int = 80
    crowd: int = 8
    tile_size: int = 1_000
    boundary: int | None = None

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be at least 1, and min_percent between 1 and 100."
            )

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap a set of this size needs to match any other set."""
        return ceil(size * self.min_percent / 100)

    def reached(self, overlap: Column, size_sum: Column) -> Column:
        return 100 * overlap.cast("long") >= self.min_percent * (size_sum - overlap)


def group_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Add ``n_shingles``, the row's set size, and ``component_id``, the smallest ``doc_id`` in its connected component.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle yields one
    shingle. A text that is null or has no words matches nothing. Rows with the same id are evaluated independently.
    Rows with a null id match as usual, and ``component_id`` is null only if no row in the component has an id.
    """
    return join_results(
        docs,
        _assign_duplicate_groups(docs, settings),
        lambda result: {"n_shingles": result.size, "component_id": result.first.doc_id},
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest id per :func:`group_near_duplicates` group, unchanged and only once."""
    return select_unique_by_keys(
        docs,
        _assign_duplicate_groups(docs, settings).filter(
            "first.id = id AND first.tag = tag"
        ),
    )


def _assign_duplicate_groups(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each row key with its shingle set's ``size`` and the ``first`` row of its connected component."""
    texts = docs.select(
        *row_key(),
        col("doc_id").cast("long").alias("doc_id"),
        col("text").alias("text"),
    )
    row_ref = struct(*ROW_KEY, "doc_id")
    with Scratch(docs.sparkSession) as scratch:
        fingerprints = _build_shingle_sets(texts, settings, share=0).drop("shingles")
        fingerprints = scratch.store(
            fingerprints.withColumn("node", monotonically_increasing_id())
        )
        dedup_aggs = (
            F.min("node").alias("node"),
            F.min(row_ref).alias("first"),
            count("*").alias("copies"),
        )
        distinct_sets = scratch.store(
            fingerprints.filter("size > 0").groupBy("digest", "size").agg(*dedup_aggs)
        )

        candidates = scratch.store(
            _prefilter_sets(distinct_sets, fingerprints, texts, settings)
        )
        full_sets = _build_shingle_sets(
            texts.join(candidates, ROW_KEY)
            .dropDuplicates(ROW_KEY)
            .select("node", "text"),
            settings,
        )
        components = _find_components(
            _shared_shingles(full_sets, settings, scratch), settings, scratch
        )

        grouped = distinct_sets.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
        grouped = scratch.store(grouped)
        representatives = scratch.store(
            grouped.groupBy("component").agg(F.min("first").alias("first"))
        )
        by_digest = scratch.store(
            grouped.drop("first")
            .join(representatives, "component")
            .select("digest", "first")
        )
        empty_docs = fingerprints.filter("size = 0").withColumn("first", row_ref)
        assignments = (
            fingerprints.filter("size > 0")
            .join(by_digest, "digest")
            .unionByName(empty_docs)
        )
        return materialize(assignments.select(*ROW_KEY, "size", "first").distinct())


def _build_shingle_sets(
    texts: DataFrame, settings: JoinSettings, share: float = 1.0
) -> DataFrame:
    """Replace ``text`` with its set's ``size``, ``digest`` and ``shingles`` in the lowest ``share`` of hash space."""
    max_hash = min(int(share * 2**64), 2**64 - 1)
    passthrough_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in texts.drop("text").dtypes
    )
    shingle_fn = partial(
        _shingle_batches, n_words=settings.shingle_words, highest=max_hash
    )
    return texts.mapInArrow(
        shingle_fn,
        f"{passthrough_schema}, size long, digest binary, shingles array<long>",
    )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], n_words: int, highest: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, 4 * CHUNK_BYTES):
        words = split_words(chunk["text"], fold_case=True)
        word_values = words.values()
        ngrams, sets = ngram_hashes(word_values, n_words), []
        for start, stop in pairwise(words.bounds.tolist()):
            if stop - start >= n_words:
                hashes = np.sort(ngrams[start : stop - n_words + 1])
                sets.append(hashes[changes(hashes)])
            else:
                sets.append(
                    np.array(
                        [xxh3_64_intdigest(word_values[start:stop])] * (start < stop),
                        np.uint64,
                    )
                )
        shingles = np.concatenate(sets)
        offsets = lengths_to_offsets([len(hashes) for hashes in sets])
        sample_indices = np.flatnonzero(shingles <= highest)
        chunk = chunk.drop_columns("text").append_column(
            "size", pa.array(np.diff(offsets))
        )
        chunk = chunk.append_column(
            "digest", pa.array([xxh3_128_digest(hashes) for hashes in sets])
        )
        yield chunk.append_column(
            "shingles",
            to_list_array(
                shingles[sample_indices].view(np.int64),
                sample_indices.searchsorted(offsets),
            ),
        )


def _prefilter_sets(
    sets: DataFrame, fingerprints: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return one row per set that can still meet the minimum overlap without its exclusive shingles.

    Only a sample of the hash space is counted: 1.5 times the fraction of a set that may be exclusive, which is almost
    always enough to decide. Sampled shingles are shuffled with only the row id, so sets with a duplicate id always pass.
    """
    sampled = _build_shingle_sets(
        texts.select("id", "text"),
        settings,
        share=1.5 * (100 - settings.min_percent) / 100,
    )
    by_shingle = sampled.select("id", explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    shingle_counts = (
        by_shingle.agg(count("*").alias("copies"), F.min("id").alias("id"))
        .groupBy("id", "copies")
        .count()
    )
    # Avoid an anti join on ``shingle_counts``: the optimizer would push it below the count and reshuffle every shingle.
    duplicate_ids = (
        fingerprints.groupBy("id")
        .agg((count("*") > 1).alias("is_repeated"))
        .filter("is_repeated")
    )
    flagged_sets = sets.select("first.*", "node", "size", "copies").join(
        duplicate_ids, "id", "left"
    )
    can_match = col("size") - coalesce("count", lit(0)) >= settings.least_overlap(
        col("size")
    )
    return (
        flagged_sets.join(shingle_counts, ["id", "copies"], "left")
        .filter(can_match | col("is_repeated"))
        .select(*ROW_KEY, "node")
    )


def _shared_shingles(
    sets: DataFrame, settings: JoinSettings, scratch: Scratch
) -> DataFrame:
    """Return each candidate set's ``shared`` (non-exclusive) shingles, rarest first, and their parity sketch."""
    sets = scratch.store(sets.drop("digest"))
    postings = sets.select("node", "size", explode("shingles").alias("shingle"))
    frequencies = scratch.store(postings.groupBy("shingle").count().filter("count > 1"))
    shared_postings = scratch.store(postings.join(frequencies, "shingle"))
    scratch.discard(sets, frequencies)
    sketch_aggs = [
        expr(
            f"bit_xor(IF(shiftright(shingle, 6) & 3 = {word}, shiftleft(1L, int(shingle & 63)), 0L)) AS {name}"
        )
        for word, name in enumerate(_SKETCH_COLUMNS)
    ]
    sorted_shingles = sort_array(collect_list(struct("count", "shingle"))).getField(
        "shingle"
    )
    by_set = shared_postings.repartition("node").groupBy("node", "size")
    shared = by_set.agg(
        count("*").alias("n_shared"), *sketch_aggs, sorted_shingles.alias("shared")
    )
    shared = scratch.store(
        shared.filter(col("n_shared") >= settings.least_overlap(col("size")))
    )
    scratch.discard(shared_postings)
    return shared


def _find_components(
    sets: DataFrame, settings: JoinSettings, scratch: Scratch
) -> DataFrame:
    postings = _build_posting_lists(sets, settings, scratch)
    leader_pairs = (
        postings.filter("leader != node")
        .select("leader", "node")
        .toDF("a", "b")
        .distinct()
    )
    leader_components = connected_components(
        _verify_pairs(leader_pairs, sets, settings, scratch), scratch
    )
    grouped = postings.join(leader_components, "node", "left").withColumn(
        "group", coalesce("component", "node")
    )
    signatures = _prune_resolved_signatures(grouped, sets, scratch)
    boundary = (
        choose_size_boundary(signatures)
        if settings.boundary is None
        else settings.boundary
    )
    edges = _verify_pairs(
        _size_aware_pairs(signatures, boundary, settings), sets, settings, scratch
    )
    return connected_components(edges.union(leader_components), scratch)


def _build_posting_lists(
    sets: DataFrame, settings: JoinSettings, scratch: Scratch
) -> DataFrame:
    """Build the signatures' posting lists. A long list's ``leader`` is its set with the highest shared fraction.

    ``reach`` is an upper bound on a set's overlap with any set whose first or second common shingle is this one. In a
    matching pair, the smaller set's bound must meet the threshold against a set of its own size, and the larger set's
    bound must meet it against the smallest such set in the list.
    """
    # Exclusive shingles are the rarest, so they occupy the start of the signature and never match.
    size = col("size")
    n_shared = col("n_shared")
    max_overlap = col("reach")
    signature = F.slice(
        "shared", 1, (n_shared - settings.least_overlap(size) + 2).cast("int")
    )
    postings = sets.select(
        "node", size, n_shared, posexplode(signature).alias("place", "shingle")
    )
    postings = postings.withColumn(
        "reach", least(n_shared, n_shared - col("place") + 1)
    )
    list_stats = postings.groupBy("shingle").agg(
        when(
            count("*") > 1, F.min(when(settings.reached(max_overlap, 2 * size), size))
        ).alias("smallest"),
        when(
            count("*") > settings.crowd, F.max(struct(n_shared / size, "node")).node
        ).alias("leader"),
    )
    with_stats = postings.join(
        scratch.store(list_stats.filter("smallest IS NOT NULL")), "shingle"
    )
    candidates = with_stats.filter(
        settings.reached(max_overlap, size + col("smallest"))
    )
    return scratch.store(
        candidates.select("shingle", "node", "place", max_overlap, "leader")
    )


def _prune_resolved_signatures(
    postings: DataFrame, sets: DataFrame, scratch: Scratch
) -> DataFrame:
    """Rebuild the signatures, dropping shingles whose entire posting list belongs to one group.

    Each entry holds the ``length`` of its posting list, the number of sets outside the list's largest group
    (``outsiders``), and whether this set is one of them.
    """
    list_stats = postings.groupBy("shingle", "group").count().groupBy("shingle")
    list_stats = list_stats.agg(
        F.sum("count").alias("length"), F.max(struct("count", "group")).alias("largest")
    )
    entry = struct(
        "place",
        "shingle",
        "reach",
        "length",
        (col("length") - col("largest.count")).alias("outsiders"),
        (col("group") != col("largest.group")).alias("is_outsider"),
    )
    by_set = postings.join(
        scratch.store(list_stats.filter("length > largest.count")), "shingle"
    ).groupBy("node", "group")
    signatures = by_set.agg(sort_array(collect_list(entry)).alias("signature"))
    return scratch.store(signatures.join(sets.drop("shared"), "node"))


def choose_size_boundary(signatures: DataFrame) -> int:
    """Return the signature length cutoff that maximises the savings of subset enumeration over posting list scans."""
    entries = signatures.select(F.size("signature").alias("n"), inline("signature"))
    scan_cost = when(col("is_outsider"), col("length")).otherwise(col("outsiders"))
    subset_cost = (col("n") - 1) / 2
    by_length = (
        entries.filter(col("n") <= _MAX_LIGHT_SIGNATURE_LENGTH)
        .groupBy("n")
        .agg(F.sum(scan_cost - subset_cost))
    )
    lengths, savings = zip((0, 0), *sorted(by_length.collect()), strict=True)
    return lengths[np.cumsum(savings).argmax()]


def _size_aware_pairs(
    signatures: DataFrame, boundary: int, settings: JoinSettings
) -> DataFrame:
    """Return candidate pairs ``(a, b)`` from different groups whose signatures share enough shingles."""
    is_light = (F.size("signature") <= boundary) & (
        settings.least_overlap(col("size")) > 1
    )
    entries = signatures.select(
        *_SET_COLUMNS, is_light.alias("is_light"), "signature", inline("signature")
    )
    postings = entries.drop("signature").withColumn("second", lit(0).cast("long"))
    later_entry = explode(
        F.filter("signature", lambda entry: entry.place > col("place"))
    )
    subsets = (
        entries.filter("is_light").withColumn("later", later_entry).drop("signature")
    )
    subsets = subsets.withColumns(
        {"second": col("later.shingle"), "reach": col("later.reach")}
    ).drop("later")

    def union_routes(*dfs: DataFrame) -> DataFrame:
        return reduce(
            DataFrame.unionByName,
            (df.withColumn("route", lit(route)) for route, df in enumerate(dfs)),
        )

    # Route 0: heavy sets probe all postings. 1: light sets probe heavy postings. 2: light sets join on subsets.
    light = postings.filter("is_light")
    heavy = postings.filter("NOT is_light")
    probes = union_routes(heavy, light, subsets).filter("is_outsider")
    index = union_routes(postings, heavy, subsets)
    n_rows, n_columns = (
        tile_count(col(count_col), settings.tile_size)
        for count_col in ("outsiders", "length")
    )
    x = replicate_to_tiles(probes, "row", n_rows, "column", n_columns).alias("x")
    y = replicate_to_tiles(index, "column", n_columns, "row", n_rows).alias("y")

    size_sum = col("x.size") + col("y.size")
    # Each differing parity bit implies at least one shingle in the sets' symmetric difference.
    hamming_distance = sum(
        bit_count(col(f"x.{name}").bitwiseXOR(col(f"y.{name}")))
        for name in _SKETCH_COLUMNS
    )
    max_overlap = least(
        "x.reach",
        "y.reach",
        shiftright(col("x.n_shared") + col("y.n_shared") - hamming_distance, 1),
    )
    matches = x.join(y, ["route", "shingle", "second", "row", "column"]).filter(
        expr("x.group != y.group AND (x.node < y.node OR NOT y.is_outsider)")
        & settings.reached(max_overlap, size_sum)
    )
    pair_cols = [
        least("x.node", "y.node").alias("a"),
        greatest("x.node", "y.node").alias("b"),
    ]
    min_matches = (
        when(settings.reached(lit(1), size_sum), 1).otherwise(2).alias("needed")
    )
    match_counts = matches.groupBy(*pair_cols, min_matches).agg(
        F.sum(when(col("route") == 2, 2).otherwise(1)).alias("matches")
    )
    return match_counts.filter("matches >= needed").select("a", "b")


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, settings: JoinSettings, scratch: Scratch
) -> DataFrame:
    a, b = (
        sets.select("node", "size", "shared").toDF(
            side, f"{side}_size", f"{side}_shared"
        )
        for side in "ab"
    )
    overlap = F.size(array_intersect("a_shared", "b_shared"))
    joined = scratch.store(pairs).join(a, "a").join(b, "b")
    return joined.filter(
        settings.reached(overlap, col("a_size") + col("b_size"))
    ).select("a", "b")
