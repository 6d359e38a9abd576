"""Link near-duplicate embeddings using lattice hashing and keep one per connected component.

In each hash table, a vector is indexed in one lattice cell (as a ``resident``) and probes that cell and its nearest
neighbors (as a query, or ``visitor``). Queries are compared only with the vectors indexed in the cells they probe.
Pairs are never emitted: each task outputs a link count per vector and a spanning forest, so the row count is linear
rather than quadratic in the size of a near-duplicate cluster. Tables are processed sequentially, so only one table's
shuffled vectors are on disk at a time.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    first,
    floor,
    forall,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from fieldclock.llm.batches import group_offsets, to_list_array, align_batches_to_groups
from fieldclock.llm.components import connected_components, find_component_roots
from fieldclock.llm.lattice import LatticeHash
from fieldclock.llm.scratch import Scratch, materialize
from fieldclock.llm.tiles import replicate_to_tiles, tile_count

THRESHOLD = 0.93
RECALL = 0.995
TILE_SIZE = 512

_TARGET_CELL_SIZE = 256
_VECTOR_BATCH_SIZE = 2_048
_TILE_KEY = ["cell", "visitor_stripe", "resident_stripe"]


def link_near_duplicates(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ``(vec_id, embedding, label)`` row.

    Two rows are linked if their labels are equal and their cosine similarity, in double precision, is at least
    ``threshold``. The hash tables are sized to achieve ``recall`` for pairs at the threshold at any dataset size, with
    higher recall for more similar pairs. Pairs below the threshold are never linked. ``component_id`` is the minimum
    id in the connected component, and the row with that id is marked ``kept``.

    A row is never linked if its label is null or its vector is null, empty, zero, or has a null or non-finite element.
    Vectors of different dimensions are not linked. Exact duplicates link to each other. A row with a null id is linked
    as usual but not kept. Other columns are ignored. ``tile_size`` bounds task memory and doesn't affect the result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1).")
    with Scratch(vectors.sparkSession) as scratch:
        keyed = scratch.store(_with_dedup_keys(vectors))
        by_digest = keyed.filter(col("digest").isNotNull()).groupBy("digest", "family")
        deduplicated = by_digest.agg(
            count("*").alias("copies"), first("embedding").alias("embedding")
        )
        nodes = scratch.store(
            deduplicated.withColumn("node", monotonically_increasing_id())
        )

        max_family_size = nodes.groupBy("family").count().agg(F.max("count")).first()[0]
        hashing = LatticeHash.plan(
            threshold, max_family_size or 0, recall, _TARGET_CELL_SIZE
        )
        edges = _search_hash_tables(
            nodes.drop("digest"), hashing, threshold, tile_size, scratch
        )

        degrees = edges.groupBy(col("a").alias("node")).agg(
            F.sum("n_links").alias("n_links")
        )
        linked = nodes.join(degrees, "node", "left").join(
            connected_components(edges, scratch), "node", "left"
        )
        n_links = coalesce("n_links", lit(0)) + col("copies") - 1
        linked = linked.select(
            "digest",
            n_links.alias("n_links"),
            coalesce("component", "node").alias("component"),
        )
        members = scratch.store(
            _left_join_nullable_key(
                keyed.select("vec_id", "digest"), scratch.store(linked), "digest"
            )
        )
        component_ids = scratch.store(
            members.groupBy("component").agg(F.min("vec_id").alias("component_id"))
        )
        component_id = coalesce("component_id", "vec_id")
        return materialize(
            _left_join_nullable_key(members, component_ids, "component").select(
                "vec_id",
                coalesce("n_links", lit(0)).alias("n_links"),
                component_id.cast("long").alias("component_id"),
                coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
            )
        )


def _with_dedup_keys(vectors: DataFrame) -> DataFrame:
    """Add the blocking key ``family`` and the exact-duplicate key ``digest``, which is null for invalid rows."""
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    digest_parts = [
        xxhash64(lit(part), "label", "embedding").alias(part)
        for part in ("high", "low")
    ]
    blocking_key = xxhash64("label", size("embedding"))
    return vectors.select(
        "vec_id", "embedding", blocking_key, when(is_valid, struct(*digest_parts))
    ).toDF("vec_id", "embedding", "family", "digest")


def _left_join_nullable_key(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join on ``key``, handling null keys separately to avoid partition skew."""
    return df.join(lookup, key).unionByName(
        df.filter(col(key).isNull()), allowMissingColumns=True
    )


def _search_hash_tables(
    vectors: DataFrame,
    hashing: LatticeHash,
    threshold: float,
    tile_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Run :func:`_compare_tiles` on each hash table and union the resulting edges."""
    assigned = _assign_cells(vectors, hashing, scratch)
    edges_by_table = []
    compare = partial(_compare_tiles, probes=hashing.probes, threshold=threshold)
    for table in range(hashing.tables):
        tiles = _assign_tiles(assigned, table, hashing.probes, tile_size)
        tiles = tiles.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY, "family")
        edges_by_table.append(
            scratch.store(tiles.mapInArrow(compare, "a long, b long, n_links long"))
        )
    scratch.discard(assigned)
    return reduce(DataFrame.union, edges_by_table)


def _assign_cells(
    vectors: DataFrame, hashing: LatticeHash, scratch: Scratch
) -> DataFrame:
    """Add each vector's ``cells`` and ``visits``, the slots and sizes of its probed cells that contain candidates.

    Cell sizes are aggregated and joined using only the keys, so each vector is shuffled once here.
    """
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in [*vectors.dtypes, ("cells", "array<int>")]
    )
    with Scratch(vectors.sparkSession) as local_scratch:
        hashed = local_scratch.store(
            vectors.mapInArrow(partial(_hash_vectors, hashing=hashing), schema)
        )
        probe_rows = hashed.select(
            "node", "family", posexplode("cells").alias("slot", "key")
        )
        probe_rows = probe_rows.withColumn(
            "cell", xxhash64("family", floor(col("slot") / hashing.probes), "key")
        )
        is_primary = col("slot") % hashing.probes == 0
        sizes = probe_rows.groupBy("cell").agg(
            count("*").alias("visitors"), count_if(is_primary).alias("residents")
        )
        by_node = probe_rows.join(
            local_scratch.store(sizes.filter("residents > 0 AND visitors > 1")), "cell"
        ).groupBy("node")
        candidate_probes = by_node.agg(
            collect_list(struct("slot", "visitors", "residents")).alias("visits")
        )
        return scratch.store(hashed.join(candidate_probes, "node"))


def _assign_tiles(
    vectors: DataFrame, table: int, probes: int, tile_size: int
) -> DataFrame:
    """Replicate each vector to its tiles in ``table``, keeping its cells up to and including that table."""
    primary_slot, slot = table * probes, col("slot")
    table_probes = F.filter(
        "visits",
        lambda probe: probe.slot.between(primary_slot, primary_slot + probes - 1),
    )
    probe_rows = vectors.select("*", inline(table_probes))

    n_query_stripes, n_index_stripes = (
        tile_count(col(side), tile_size) for side in ("visitors", "residents")
    )
    probe_rows = probe_rows.withColumn(
        "resides", explode(sequence(lit(0), (slot == primary_slot).cast("int")))
    )
    is_indexed = col("resides") == 1
    n_own = when(is_indexed, n_index_stripes).otherwise(n_query_stripes)
    n_other = when(is_indexed, n_query_stripes).otherwise(n_index_stripes)
    return replicate_to_tiles(probe_rows, "own", n_own, "other", n_other).select(
        xxhash64("family", get("cells", slot)).alias("cell"),
        when(is_indexed, col("other")).otherwise(col("own")).alias("visitor_stripe"),
        when(is_indexed, col("own")).otherwise(col("other")).alias("resident_stripe"),
        "resides",
        F.slice("cells", 1, primary_slot + probes).alias("cells"),
        *vectors.drop("cells", "visits").columns,
    )


def _hash_vectors(
    batches: Iterator[pa.RecordBatch], hashing: LatticeHash
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = pc.list_value_length(batch["embedding"])
        for dim in dims.unique():
            same_dim_rows = batch.filter(pc.equal(dims, dim))
            for start in range(0, len(same_dim_rows), _VECTOR_BATCH_SIZE):
                chunk = same_dim_rows[start : start + _VECTOR_BATCH_SIZE]
                values, _, norms = _flatten_embeddings(chunk["embedding"])
                cells = hashing.cells(values.reshape(len(chunk), -1) / norms[:, None])
                yield chunk.append_column(
                    "cells",
                    to_list_array(
                        cells.ravel(), np.arange(len(chunk) + 1) * cells[0].size
                    ),
                )


def _flatten_embeddings(
    embeddings: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened values, offsets and norms. Each vector is scaled by a power of two to avoid overflow."""
    offsets = embeddings.offsets.to_numpy() - embeddings.offsets[0].as_py()
    values = embeddings.flatten().to_numpy().astype(np.float64)
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))
    values = np.ldexp(values, np.repeat(-exponents, np.diff(offsets)))
    return values, offsets, np.sqrt(np.add.reduceat(values**2, offsets[:-1]))


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], probes: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each linked node ``a`` per tile, with its tile-local component's minimum node ``b`` and linked row count."""
    for batch in align_batches_to_groups(batches, _TILE_KEY):
        values, offsets, norms = _flatten_embeddings(batch["embedding"])
        nodes, copies, is_indexed = (
            batch[name].to_numpy() for name in ("node", "copies", "resides")
        )
        cells = batch["cells"].flatten().to_numpy().reshape(len(batch), -1, probes)
        n_links = np.zeros(len(batch), np.int64)
        root_nodes = nodes.copy()
        for start, stop in pairwise(
            group_offsets(batch, [*_TILE_KEY, "family"]).tolist()
        ):
            tile = values[offsets[start] : offsets[stop]].reshape(stop - start, -1)
            queries, indexed = (
                np.flatnonzero(is_indexed[start:stop] == side) for side in (0, 1)
            )
            cosines = (
                tile[queries]
                @ tile[indexed].T
                / np.outer(norms[start + queries], norms[start + indexed])
            )
            i, j = np.nonzero(
                (cosines >= threshold)
                & (nodes[start + queries, None] != nodes[start + indexed])
            )
            if not len(i):
                continue
            a, b = _deduplicate_candidate_pairs(
                start + queries[i], start + indexed[j], nodes, cells
            )
            np.add.at(n_links, np.append(a, b), copies[np.append(b, a)])
            unique_nodes, local_ids = np.unique(nodes[start:stop], return_inverse=True)
            roots = find_component_roots(
                len(unique_nodes), local_ids[a - start], local_ids[b - start]
            )
            root_nodes[start:stop] = unique_nodes[roots[local_ids]]
        yield pa.record_batch({"a": nodes, "b": root_nodes, "n_links": n_links}).filter(
            n_links > 0
        )


def _deduplicate_candidate_pairs(
    a: np.ndarray, b: np.ndarray, nodes: np.ndarray, cells: np.ndarray
) -> tuple:
    """Deduplicate the pairs in which ``a`` probes the cell of ``b`` in the last table.

    Drops pairs already found in an earlier table and keeps only one direction of each symmetric pair.
    """
    table = cells.shape[1] - 1

    def is_candidate(
        queries: np.ndarray, indexed: np.ndarray, table_index: int
    ) -> np.ndarray:
        return (cells[queries, table_index] == cells[indexed, table_index, :1]).any(
            axis=1
        )

    for earlier_table in range(table):
        is_new = ~(
            is_candidate(a, b, earlier_table) | is_candidate(b, a, earlier_table)
        )
        a, b = a[is_new], b[is_new]
    is_canonical = (nodes[a] < nodes[b]) | ~is_candidate(b, a, table)
    return a[is_canonical], b[is_canonical]
