"""Random forests trained, stored and scored as tables, since deep trees do not fit in a single process's memory.

A *cell* groups rows with the same bins and category levels; a tree needs only its resampled weight and label sum.
The top levels (*trunks*) contain nodes with many cells, whose histograms Spark aggregates in one full pass per level.
Cells are then shuffled to their subtree (*branch*), which is small enough to train without another pass. Sampling is
hash-based and labels are fixed-point integers, so the trees are independent of partitioning.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextvars import Context
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from fieldclock.models.bins import bin_column, split_points, with_bins
from fieldclock.models.data import TrainingData
from fieldclock.models.settings import SQRT_FEATURES, ForestSettings
from fieldclock.models.splits import (
    LEAF,
    NO_FEATURE,
    PATH_BITS,
    Slots,
    SplitRule,
    child_keys,
    splitmix64,
    sum_by,
)
from fieldclock.operators.encoding import Encoding
from fieldclock.sources.workspace import materialize_lookup, materialize

ROWS_PER_SHARD = 9_000
CELLS_PER_BRANCH = 16_384
# Subtrees are trained and stored in bundles. Each scoring task applies several bundles to one tile (batch) of cells.
CELLS_PER_BUNDLE = 32_768
BUNDLES_PER_TASK = 32
CELLS_PER_TILE = 65_536
_DRAWS_AT_ONCE = 2**17

_HISTOGRAM_SCHEMA = "node long, slot long, weight long, total long, n_cells long"
_CHOICE_SCHEMA = "node long, split long, gain double, n_left long, n_right long"
_BUNDLE_SCHEMA = (
    "bundle long, trees array<long>, roots array<long>, splits array<int>, leaves array<long>, "
    "gains array<struct<tree: long, feature: long, gain: double>>"
)

type Resampler = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, ...]]]


@dataclass(frozen=True, eq=False)
class ForestModel:
    """Random forest that predicts ``offset`` plus ``unit`` times the mean leaf value, clipped to ``limits``."""

    encoding: Encoding
    trunks: pd.DataFrame
    bundles: DataFrame
    cuts: Mapping[str, Sequence[float]]
    n_trees: int
    offset: float
    unit: float
    limits: Sequence[float]

    @classmethod
    def fit(cls, data: TrainingData, settings: ForestSettings) -> "ForestModel":
        """Fit the forest. Labels must be non-constant, and are centred since a tree with an empty sample predicts 0."""
        stats = data.label_summary()
        n_features = data.encoding.width
        cuts = {
            name: split_points(data, name, settings) for name in data.encoding.numeric
        }
        # Quantize labels to 40 bits, or fewer if the label sum of a bootstrap sample could overflow.
        max_deviation = max(stats.high - stats.mean, stats.mean - stats.low)
        unit = 2.0 ** (
            math.frexp(max_deviation)[1] - min(40, 62 - stats.n.bit_length())
        )
        row_seed, node_seed = (
            np.random.default_rng(settings.seed).integers(2**62, size=2).tolist()
        )
        n_sampled_features = (
            math.ceil(math.sqrt(n_features))
            if settings.max_features == SQRT_FEATURES
            else n_features
        )
        slots = _build_slots(data.encoding, cuts)
        rule = SplitRule(
            slots,
            n_features,
            n_sampled_features,
            settings.depth_limit,
            settings.least_leaf,
            node_seed,
        )

        def materialize_shards() -> tuple[DataFrame, int]:
            n_shards = math.ceil(stats.n / ROWS_PER_SHARD)
            label = F.round((col(data.label).cast("double") - stats.mean) / unit).cast(
                "long"
            )
            rows = _with_cell(data.train, data.encoding, cuts).select(
                "job_id", "_cell", label.alias("label")
            )
            sharded_df = _shards(rows, n_shards, row_seed)
            # A cell can span shards, so count one extra cell per shard boundary.
            return (
                sharded_df,
                sharded_df.select("_cell").distinct().count() + n_shards - 1,
            )

        # Other forests reuse these shards, so they must outlive this forest's scratch scope.
        cache_key = f"shards of {ROWS_PER_SHARD} rows, {settings.n_bins} bins, seed {settings.seed}"
        shards, n_cells = data.summary(
            cache_key, lambda: Context().run(materialize_shards)
        )
        resample = _make_resampler(settings, slots)
        trunks = _grow_top_levels(shards, resample, rule, settings.n_trees, n_cells)
        bundles = materialize(
            _grow_subtrees(
                shards, resample, rule, trunks, len(cuts) + len(data.encoding.levels)
            )
        )
        return cls(
            data.encoding,
            trunks,
            bundles,
            cuts,
            settings.n_trees,
            stats.mean,
            unit,
            (stats.low, stats.high),
        )

    def transform(self, rows: DataFrame, column: str) -> DataFrame:
        """Add the prediction column, null if any numeric feature is null. Eagerly score each distinct cell once."""
        binned_df = materialize(_with_cell(rows, self.encoding, self.cuts))
        totals = materialize_lookup(
            self._leaf_totals(binned_df.select("_cell").distinct())
        )
        prediction = self.offset + self.unit * (col("_total") / self.n_trees)
        prediction = least(
            greatest(prediction, lit(self.limits[0])), lit(self.limits[1])
        )
        for name in self.encoding.numeric:
            prediction = when(col(name).isNotNull(), prediction)
        return (
            binned_df.join(totals, "_cell")
            .withColumn(column, prediction)
            .drop("_cell", "_total")
        )

    def importances(self) -> np.ndarray:
        """Return feature importances: each feature's fraction of a tree's total split gain, averaged over trees."""
        top_nodes = self.trunks[self.trunks.split != LEAF]
        features = _build_slots(self.encoding, self.cuts).feature[top_nodes.split]
        top_gains = pa.table(
            {
                "tree": top_nodes.key // 2**PATH_BITS,
                "feature": features,
                "gain": top_nodes.gain,
            }
        )
        gains = self.bundles.select(inline("gains")).union(
            self.bundles.sparkSession.createDataFrame(top_gains)
        )
        by_tree = gains.groupBy("tree", "feature").agg(F.sum("gain").alias("gain"))
        by_tree = by_tree.withColumn(
            "share", col("gain") / F.sum("gain").over(Window.partitionBy("tree"))
        )
        share_by_feature = dict(by_tree.groupBy("feature").sum("share").collect())
        shares = np.array(
            [
                share_by_feature.get(feature, 0.0)
                for feature in range(self.encoding.width)
            ]
        )
        return shares / (shares.sum() or 1)

    def save(self, path: str) -> dict:
        trunks = self.bundles.sparkSession.createDataFrame(
            pa.table(self.trunks.reset_index(names="node"))
        )
        trunks.write.parquet(f"{path}/trunks")
        self.bundles.write.option("maxRecordsPerFile", BUNDLES_PER_TASK).parquet(
            f"{path}/bundles"
        )
        return {
            name: getattr(self, name)
            for name in ("cuts", "n_trees", "offset", "unit", "limits")
        }

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, encoding: Encoding, details: dict
    ) -> "ForestModel":
        trunks = (
            spark.read.parquet(f"{path}/trunks")
            .toArrow()
            .sort_by("node")
            .drop_columns("node")
            .to_pandas()
        )
        return cls(
            encoding,
            trunks,
            spark.read.schema(_BUNDLE_SCHEMA).parquet(f"{path}/bundles"),
            **details,
        )

    def _leaf_totals(self, cells: DataFrame) -> DataFrame:
        """Sum the leaf values for each ``_cell`` as ``_total``, scoring every tile against every forest partition."""
        slots = _build_slots(self.encoding, self.cuts)
        trunk_splits = self.trunks.split.to_numpy()

        def score_tile(tile: pa.Table, bundles: pa.Table) -> pa.Table:
            if not tile.num_rows:
                return pa.table(
                    {"_cell": tile["_cell"], "_total": pa.array([], pa.int64())}
                )
            matrix = (
                tile["_cell"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(tile.num_rows, -1)
            )
            totals = np.zeros(tile.num_rows, np.int64)
            sorted_bundles = bundles.sort_by("bundle").select(
                ["trees", "roots", "splits", "leaves"]
            )

            @lru_cache(maxsize=1)
            def find_subtree_roots(tree: int) -> np.ndarray:
                return slots.descend(trunk_splits, np.full(len(matrix), tree), matrix)

            for bundle_row in zip(*sorted_bundles.columns, strict=True):
                trees, roots, splits, leaves = (
                    field.values.to_numpy().astype(np.int64) for field in bundle_row
                )
                root_index = np.full(len(trunk_splits), -1)
                leaf_index = np.cumsum(splits == LEAF) - 1
                root_index[roots] = np.arange(len(roots))
                for tree in trees.tolist():
                    idx = np.flatnonzero(
                        (root := root_index[find_subtree_roots(tree)]) >= 0
                    )
                    totals[idx] += leaves[
                        leaf_index[
                            slots.descend(splits, root[idx], matrix.take(idx, axis=0))
                        ]
                    ]
            return pa.table({"_cell": tile["_cell"], "_total": totals})

        n_parts = int(self.trunks.bundle.max()) // BUNDLES_PER_TASK + 1
        n_tiles = cells.count() // CELLS_PER_TILE + 1
        part_ids, tile_ids = (
            explode(sequence(lit(0), lit(n - 1))) for n in (n_parts, n_tiles)
        )
        replicated_cells = cells.withColumns(
            {"part": part_ids, "tile": pmod(F.hash("_cell"), n_tiles)}
        )
        # Co-locate a tree's bundles so that each cell traverses the top levels once rather than once per bundle.
        bundle_part_id = (col("bundle") / BUNDLES_PER_TASK).cast("int")
        replicated_bundles = self.bundles.drop("gains").withColumns(
            {"part": bundle_part_id, "tile": tile_ids}
        )
        partition_id = col("part") * n_tiles + col("tile")
        grouped_cells, grouped_bundles = (
            df.withColumn("pair", partition_id)
            .repartitionById(n_parts * n_tiles, "pair")
            .groupBy("pair")
            for df in (replicated_cells, replicated_bundles)
        )
        partial_sums = grouped_cells.cogroup(grouped_bundles).applyInArrow(
            score_tile, "_cell array<int>, _total long"
        )
        return partial_sums.groupBy("_cell").agg(F.sum("_total").alias("_total"))


def _build_slots(encoding: Encoding, cuts: Mapping[str, Sequence[float]]) -> Slots:
    """Build the slot layout. Each column's last slot holds values with no bin or level and is never split on."""
    slots, feature = [], len(encoding.numeric)
    for column, name in enumerate(encoding.numeric):
        slots += [(column, column, len(slots))] * (len(cuts[name]) + 1) + [
            (column, NO_FEATURE, len(slots))
        ]
    for column, levels in enumerate(encoding.levels.values(), len(encoding.numeric)):
        slots += [
            (column, feature + level, len(slots) + level)
            for level in range(len(levels))
        ]
        slots.append((column, NO_FEATURE, len(slots)))
        feature += len(levels)
    return Slots(*map(np.array, zip(*slots, strict=True)))


def _with_cell(
    rows: DataFrame, encoding: Encoding, cuts: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Add ``_cell``, an array of the row's slot index in each column, as numbered by :func:`_build_slots`."""
    cell = []
    slot_offset = 0
    feature_offset = len(encoding.numeric)
    for name in encoding.numeric:
        cell.append(
            slot_offset
            + coalesce(col(bin_column(name)).cast("int"), lit(len(cuts[name]) + 1))
        )
        slot_offset += len(cuts[name]) + 2
    for position_column, levels in zip(
        encoding.position_columns, encoding.levels.values(), strict=True
    ):
        cell.append(
            slot_offset
            + coalesce(col(position_column) - feature_offset, lit(len(levels)))
        )
        slot_offset = slot_offset + len(levels) + 1
        feature_offset = feature_offset + len(levels)
    binned_df = encoding.with_positions(with_bins(rows, cuts)).withColumn(
        "_cell", array(*cell).cast("array<int>")
    )
    return binned_df.drop(*map(bin_column, cuts), *encoding.position_columns)


def _shards(rows: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Materialize the rows sorted by cell. Each row, including duplicates, gets its own ``draw`` hash for sampling."""
    duplicate_index = row_number().over(
        Window.partitionBy(rows.columns).orderBy("job_id")
    )
    hashed_df = rows.select(
        "_cell",
        "label",
        xxhash64(lit(seed), *rows.columns, duplicate_index).alias("draw"),
    )
    return materialize(
        hashed_df.repartitionByRange(n_shards, "_cell", "draw").sortWithinPartitions(
            "_cell"
        )
    )


def _make_resampler(settings: ForestSettings, slots: Slots) -> Resampler:
    """Return a function that resamples shard batches and yields arrays of trees, cells, weights and label sums.

    A Poisson bootstrap lets each tree sample each row independently, without access to the other rows.
    """
    n_trees = settings.n_trees
    draws_per_step = _DRAWS_AT_ONCE
    slot_dtype = np.min_scalar_type(len(slots.column))
    poisson_cdf = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])
    quantiles = np.searchsorted(
        poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
    ).astype(np.uint8)
    count_lookup = quantiles if settings.bootstrap else np.ones_like(quantiles)

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in filter(len, batches):
            cells = batch["_cell"].flatten().to_numpy().reshape(len(batch), -1)
            starts = np.flatnonzero(np.diff(cells, axis=0, prepend=-1).any(axis=1))
            cells = cells[starts].astype(slot_dtype)
            step = math.ceil(draws_per_step / len(batch))
            for first_tree in range(0, n_trees, step):
                draws = (
                    batch["draw"].to_numpy()
                    + np.arange(first_tree, min(first_tree + step, n_trees))[:, None]
                )
                sample_counts = count_lookup[
                    (splitmix64(draws) >> 48).view(np.int64)
                ].astype(np.int64)
                weight = np.add.reduceat(sample_counts, starts, axis=1)
                total = np.add.reduceat(
                    sample_counts * batch["label"].to_numpy(), starts, axis=1
                )
                tree, cell = sampled_idx = np.nonzero(weight)
                yield first_tree + tree, cells.take(cell, axis=0), weight[
                    sampled_idx
                ], total[sampled_idx]

    return resample


def _grow_top_levels(
    shards: DataFrame, resample: Resampler, rule: SplitRule, n_trees: int, n_cells: int
) -> pd.DataFrame:
    """Grow each tree down to its subtree roots, which are left unsplit and assigned a ``bundle`` ID."""
    keys = np.arange(n_trees) << PATH_BITS | 1
    sizes = np.full(n_trees, n_cells)
    levels = []
    while len(keys):
        level = pd.DataFrame(
            {"key": keys, "n_cells": sizes, "split": LEAF, "gain": 0.0}
        )
        level.index += sum(map(len, levels))
        levels.append(level)
        large_node_keys = level.key[level.n_cells > CELLS_PER_BRANCH]
        if large_node_keys.empty or len(levels) > rule.max_depth:
            break
        splits = _split_nodes(
            shards, resample, rule, pd.concat(levels).split.to_numpy(), large_node_keys
        )
        for name in ("split", "gain"):
            level.loc[splits.index, name] = splits[name]
        keys = child_keys(level.key[splits.index].to_numpy())
        sizes = splits[["n_left", "n_right"]].to_numpy().ravel()
    trunks = pd.concat(levels)
    subtree_sizes = trunks[trunks.split == LEAF].sort_values("key").n_cells
    bundle_ids = (subtree_sizes.cumsum() - subtree_sizes) // CELLS_PER_BUNDLE
    return trunks.assign(bundle=bundle_ids.reindex(trunks.index, fill_value=-1))


def _split_nodes(
    shards: DataFrame,
    resample: Resampler,
    rule: SplitRule,
    splits: np.ndarray,
    keys: pd.Series,
) -> pd.DataFrame:
    """Find the best split, if any, and the child cell counts for each node in ``keys`` in one pass over all rows."""
    slots = rule.slots
    target_nodes = keys.index.to_numpy()

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, cells, weight, total in resample(batches):
            node = slots.descend(splits, tree, cells)
            idx = np.flatnonzero(np.isin(node, target_nodes))
            sums = slots.histogram(
                node[idx],
                cells.take(idx, axis=0),
                weight[idx],
                total[idx],
                np.ones_like(idx),
            )
            yield pa.record_batch(sums, ["node", "slot", "weight", "total", "n_cells"])

    def choose_splits(histogram: pa.Table) -> pa.Table:
        sorted_histogram = histogram.drop_columns("block").sort_by(
            [("node", "ascending"), ("slot", "ascending")]
        )
        node, slot, weight, total, n_cells = (
            column.to_numpy() for column in sorted_histogram.columns
        )
        nodes, node = np.unique(node, return_inverse=True)
        indices_by_column = (
            np.flatnonzero(slots.column[slot] == column)
            for column in range(slots.column[-1] + 1)
        )
        histograms = [
            (node[idx], slot[idx], weight[idx], total[idx]) for idx in indices_by_column
        ]
        n_rows, totals = (
            sum_by(histograms[0][0], value, len(nodes)) for value in histograms[0][2:]
        )
        split, gain = rule.choose(keys[nodes].to_numpy(), n_rows, totals, histograms)
        split_column_counts = n_cells * (
            slots.column[slot] == slots.column[split[node]]
        )
        sizes = sum_by(
            2 * node + slots.goes_right(split[node], slot),
            split_column_counts,
            2 * len(nodes),
        )
        return pa.table(
            {
                "node": nodes,
                "split": split,
                "gain": gain,
                "n_left": sizes[::2],
                "n_right": sizes[1::2],
            }
        )

    sums = [F.sum(name).alias(name) for name in ("weight", "total", "n_cells")]
    histograms = (
        shards.mapInArrow(build_histograms, _HISTOGRAM_SCHEMA)
        .groupBy("node", "slot")
        .agg(*sums)
    )
    block = floor(col("node") / math.ceil(CELLS_PER_BUNDLE / len(slots.column)))
    best_splits = (
        histograms.withColumn("block", block)
        .groupBy("block")
        .applyInArrow(choose_splits, _CHOICE_SCHEMA)
    )
    return (
        best_splits.where(col("split") != LEAF)
        .toArrow()
        .to_pandas()
        .set_index("node")
        .sort_index()
    )


def _grow_subtrees(
    shards: DataFrame,
    resample: Resampler,
    rule: SplitRule,
    trunks: pd.DataFrame,
    n_columns: int,
) -> DataFrame:
    """Shuffle the resampled cells by bundle, train the subtrees, and return one row per bundle."""
    slots, trunk_keys, trunk_splits, bundle_ids = rule.slots, *(
        trunks[c].to_numpy() for c in ("key", "split", "bundle")
    )
    slot_dtype = np.min_scalar_type(len(slots.column))
    row_dtype = np.dtype(
        [
            ("branch", "<i4"),
            ("cells", slot_dtype, (n_columns,)),
            ("weight", "<i4"),
            ("total", "<i8"),
        ]
    )

    def serialize_by_bundle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tree, cells, weight, total in resample(batches):
            subtree = slots.descend(trunk_splits, tree, cells)
            order = np.argsort(bundle_ids[subtree], kind="stable")
            bundles, starts = np.unique(bundle_ids[subtree[order]], return_index=True)
            chunks = np.split(
                np.rec.fromarrays([subtree, cells, weight, total], row_dtype).take(
                    order
                ),
                starts,
            )[1:]
            serialized = pa.array([chunk.tobytes() for chunk in chunks], pa.binary())
            yield pa.record_batch([bundles, serialized], ["bundle", "piece"])

    def train_bundle(chunks: pa.Table) -> pa.Table:
        bundle = chunks["bundle"][0].as_py()
        rows = np.frombuffer(b"".join(chunks["piece"].to_pylist()), row_dtype)
        roots = np.flatnonzero(bundle_ids == bundle)
        weight = rows["weight"].astype(np.int64)
        total = rows["total"].astype(np.int64)
        levels = rule.grow(
            trunk_keys[roots],
            np.searchsorted(roots, rows["branch"]),
            rows["cells"],
            weight,
            total,
        )
        keys, split, gain, means = map(np.concatenate, zip(*levels, strict=True))
        tree = keys >> PATH_BITS
        gains = pa.table(
            {"tree": tree, "feature": slots.feature[split], "gain": gain}
        ).filter(split != LEAF)
        gains = gains.group_by(["tree", "feature"], use_threads=False).aggregate(
            [("gain", "sum")]
        )
        arrays = {
            "trees": np.unique(tree[: len(roots)]),
            "roots": roots,
            "splits": split.astype(np.int32),
            "leaves": means[split == LEAF],
            "gains": pa.StructArray.from_arrays(
                [c.to_numpy() for c in gains.columns], ["tree", "feature", "gain"]
            ),
        }
        return pa.table(
            {"bundle": [bundle]}
            | {k: pa.ListArray.from_arrays([0, len(v)], v) for k, v in arrays.items()}
        )

    n_bundles = int(bundle_ids.max()) + 1
    parallelism = shards.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        math.ceil(n_bundles / BUNDLES_PER_TASK), min(n_bundles, parallelism)
    )
    chunks_df = shards.mapInArrow(
        serialize_by_bundle, "bundle long, piece binary"
    ).repartition(n_partitions, "bundle")
    return chunks_df.groupBy("bundle").applyInArrow(train_bundle, _BUNDLE_SCHEMA)
