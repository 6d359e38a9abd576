"""Connected components of a distributed graph."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from fieldclock.llm.scratch import Scratch

EDGES_PER_TASK = 500_000
MAX_ITERATIONS = 100


def connected_components(
    edges: DataFrame, scratch: Scratch, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` for each node in ``edges`` ``(a, b)``, except each component's minimum node.

    A component's id is its minimum node id. Each iteration contracts the edges within every partition and then
    applies the large-star and small-star steps of Kiveris et al. (2014), so even long chains converge in few
    iterations. A node's neighbours are only aggregated, never collected into a list.
    """
    edges = scratch.store(_orient_edges(edges, "a", "b"))
    for _ in range(MAX_ITERATIONS):
        n_partitions = max(1, math.ceil(edges.count() / links_per_task))
        contracted = scratch.store(
            edges.repartition(n_partitions).mapInArrow(
                _contract_edges, "high long, low long"
            )
        )
        scratch.discard(edges)
        if n_partitions == 1 or _is_star_forest(contracted):
            return contracted.toDF("node", "component")
        edges = _run_large_small_star(contracted, scratch)
        scratch.discard(contracted)
    raise RuntimeError(f"The components had not settled after {MAX_ITERATIONS} passes.")


def find_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the minimum reachable node for each node in ``0..n_nodes-1``, given in-memory edges ``(a, b)``."""
    parent = np.arange(n_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[a] != parent[b]
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
    return parent


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["high"].to_numpy(), batch["low"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        roots = nodes[find_component_roots(len(nodes), *node_indices.reshape(2, -1))]
        yield pa.record_batch({"high": nodes, "low": roots}).filter(nodes != roots)


def _run_large_small_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Connect each node's larger neighbours (large-star), then its smaller ones (small-star), to its minimum one."""
    with Scratch(edges.sparkSession) as temp:
        minima = temp.store(
            edges.groupBy(col("high").alias("low")).agg(F.min("low").alias("least"))
        )
        large_star = temp.store(
            edges.join(minima, "low", "left").select(
                "high", coalesce("least", "low").alias("low")
            )
        )
        minima = temp.store(large_star.groupBy("high").agg(F.min("low").alias("least")))
        small_star = _orient_edges(
            large_star.join(minima, "high"), "low", "least"
        ).union(minima)
        return scratch.store(small_star.distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree 1."""
    endpoints = (
        edges.select("high", lit(1))
        .union(edges.select("low", lit(0)))
        .toDF("node", "is_high")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter("is_high = 1 AND degree > 1").isEmpty()


def _orient_edges(edges: DataFrame, a: str, b: str) -> DataFrame:
    return edges.filter(col(a) != col(b)).select(
        greatest(a, b).alias("high"), least(a, b).alias("low")
    )
