"""Shared utilities for histogram-based training of random forests and boosted trees on the sparse encoding.

Spark ML expands each example to one entry per one-hot indicator and scans them all at every level of every tree.
This module stores one bin index per feature, regardless of categorical cardinality. The candidate splits are the
same: a threshold on a numeric feature, or a single indicator.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row

from lodgelens.operators.sampling import bounded_sample
from lodgelens.session import rows_per_task
from lodgelens.sources.workspace import checkpoint, ship_package

LEAF = -1

# Paths from the root to a set of target nodes, with one tuple per level below the root. For each node on a path, it
# holds the parent's index in the previous level, the parent's split, and an XOR mask that is 0xFF for a left child.
Paths = Sequence[tuple[np.ndarray, np.ndarray, np.ndarray]]

# Gains below this are floating-point noise.
MIN_GAIN = 1e-15

# Sample size for computing thresholds. As in Spark ML, the square of the bin count is used if it is larger.
_THRESHOLD_SAMPLE_ROWS = 10_000

# Above this node count, per-node bitmaps cost more than traversing the tree for each example.
_BITMAP_NODES = 12_000

# Approximate memory budget for a task's blocks, in bytes per row of ``rowsPerTask``.
_TASK_ROW_BYTES = 128


@dataclass(frozen=True)
class Bins:
    """Histogram bin layout.

    There is one bin per one-hot indicator, then ``per_number`` bins per numeric feature, and a final bin for
    categorical values without an indicator.

    A split is identified by a bin index. Examples go left if they have that indicator or, for a numeric split,
    if their value falls in or below that bin.
    """

    indicators: Sequence[int]
    thresholds: Sequence[Sequence[float]]

    @classmethod
    def learn(
        cls,
        examples: DataFrame,
        indicators: Sequence[int],
        class_weights: Sequence[float],
        cuts: int,
    ) -> "Bins":
        """Fit bins on a sample of encoded examples, with up to ``cuts`` thresholds per numeric feature."""
        sample = bounded_sample(
            examples,
            max(_THRESHOLD_SAMPLE_ROWS, (cuts + 1) ** 2),
            ["example_id"],
            "thresholds",
        )
        sample = (
            sample.select("example_id", "label", "scaled")
            .toArrow()
            .sort_by("example_id")
        )
        weights = np.array(class_weights)[sample["label"].to_numpy()]
        scaled = to_matrix(sample["scaled"].combine_chunks())
        return cls(
            indicators,
            [_quantile_thresholds(values, weights, cuts) for values in scaled.T],
        )

    @cached_property
    def width(self) -> int:
        return sum(self.indicators)

    @cached_property
    def per_number(self) -> int:
        return max(map(len, self.thresholds), default=0) + 1

    @property
    def count(self) -> int:
        return self.width + len(self.thresholds) * self.per_number + 1

    @property
    def vector_length(self) -> int:
        return self.width + len(self.thresholds)

    @cached_property
    def feature_of(self) -> np.ndarray:
        """The feature index of each bin except the last. Categorical features come first."""
        sizes = [*self.indicators, *[self.per_number] * len(self.thresholds)]
        return np.repeat(np.arange(len(sizes)), sizes)

    def of(self, scaled: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return the examples' bin indices as an array of shape (features, rows)."""
        numeric_bins = [
            self.width + i * self.per_number + np.searchsorted(thresholds, scaled[:, i])
            for i, thresholds in enumerate(self.thresholds)
        ]
        return np.array(
            [*np.where(codes < 0, self.count - 1, codes).T, *numeric_bins],
            np.min_scalar_type(self.count),
        )


class Splits:
    """Precomputed node split conditions for the ``binned`` examples. A leaf routes every row left."""

    def __init__(self, bins: Bins, split: np.ndarray, binned: np.ndarray):
        is_leaf = split == LEAF
        self._binned = binned.ravel()
        self._start = bins.feature_of[split] * binned.shape[1]
        self._low = np.where(is_leaf | (split >= bins.width), 0, split).astype(
            binned.dtype
        )
        self._span = np.where(is_leaf, bins.count, split - self._low).astype(
            binned.dtype
        )

    def goes_right(self, rows: np.ndarray, node: np.ndarray) -> np.ndarray:
        # Bin indices are unsigned, so an index below the range underflows and compares as above it.
        return self._binned.take(self._start.take(node) + rows) - self._low.take(
            node
        ) > self._span.take(node)


@dataclass(frozen=True)
class Tree:
    """The ``split`` and ``value`` of each node, stored in breadth-first order."""

    split: np.ndarray
    value: np.ndarray


class TreeRouter:
    """Routes a batch of ``binned`` examples through any number of trees."""

    def __init__(self, bins: Bins, binned: np.ndarray):
        self._bins = bins
        self._binned = binned
        self._rows = binned.shape[1]
        self._go_right = np.empty((bins.count, math.ceil(self._rows / 8)), np.uint8)
        self._is_known = np.zeros(bins.count, bool)

    def predict(self, tree: Tree) -> np.ndarray:
        """Return the leaf value for each example."""
        if len(tree.split) > _BITMAP_NODES:
            return tree.value.take(self._walk(tree.split), axis=0)
        return tree.value[tree.split == LEAF].take(
            self._places(self._members(tree.split)), axis=0
        )

    def locate(
        self, paths: Paths, sample_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sampled rows that reach the end of a path, and each row's path index. Skips all other nodes."""
        node_bitmaps = np.packbits(sample_mask)[None]
        for parent, split, xor_mask in paths:
            self._learn(split)
            branch_bitmaps = self._go_right.take(split, axis=0)
            branch_bitmaps ^= xor_mask
            node_bitmaps = node_bitmaps.take(parent, axis=0)
            node_bitmaps &= branch_bitmaps
        rows = np.flatnonzero(
            np.unpackbits(np.bitwise_or.reduce(node_bitmaps), count=self._rows).view(
                bool
            )
        )
        return rows, self._places(node_bitmaps).take(rows).astype(int)

    def _places(self, bitmaps: np.ndarray) -> np.ndarray:
        """Return the index of the bitmap containing each example. ``bitmaps`` must be disjoint and is mutated."""
        indices = np.zeros(self._rows, np.min_scalar_type(len(bitmaps) - 1))
        bit_value = 1
        while len(bitmaps) > 1:
            bitmaps, odd = bitmaps[::2], bitmaps[1::2]
            indices += np.unpackbits(
                np.bitwise_or.reduce(odd), count=self._rows
            ) * indices.dtype.type(bit_value)
            bitmaps[: len(odd)] |= odd
            bit_value *= 2
        return indices

    def _learn(self, split: np.ndarray) -> None:
        """Compute and cache the bitmap of examples that go right for each uncached split."""
        for bin_id in set(split[(split != LEAF) & ~self._is_known[split]].tolist()):
            row_bins = self._binned[self._bins.feature_of[bin_id]]
            self._go_right[bin_id] = np.packbits(
                row_bins != bin_id if bin_id < self._bins.width else row_bins > bin_id
            )
            self._is_known[bin_id] = True

    def _members(self, split: np.ndarray) -> np.ndarray:
        """Return a membership bitmap per leaf. Bitmaps let a single instruction route many examples."""
        self._learn(split)
        node_bitmaps = np.full_like(self._go_right[:1], 255)
        leaf_bitmaps = []
        while len(split):
            level_splits = split[: len(node_bitmaps)]
            split = split[len(node_bitmaps) :]
            is_internal = level_splits != LEAF
            leaf_bitmaps.append(node_bitmaps[~is_internal])
            node_bitmaps = node_bitmaps.repeat(2 * is_internal, axis=0)
            left = node_bitmaps[::2]
            right = node_bitmaps[1::2]
            right &= self._go_right.take(level_splits[is_internal], axis=0)
            left ^= right
        return np.concatenate(leaf_bitmaps)

    def _walk(self, split: np.ndarray) -> np.ndarray:
        """Return the node index of each example's leaf by traversing the tree one level at a time."""
        is_internal = split != LEAF
        splits = Splits(self._bins, split, self._binned)
        internal_cumsum = np.cumsum(is_internal)
        left_child = np.where(
            is_internal, 2 * internal_cumsum - 1, np.arange(len(split))
        )
        rows = np.arange(self._rows)
        node = np.zeros(self._rows, int)
        level_end = 1
        while level_end < len(split):
            node = left_child.take(node) + splits.goes_right(rows, node)
            level_end = 2 * internal_cumsum[level_end - 1] + 1
        return node


@dataclass(frozen=True)
class ExampleBlock:
    """A batch of examples processed together. ``number`` seeds random sampling within the block."""

    number: int
    binned: np.ndarray
    labels: np.ndarray
    held_out: np.ndarray

    def __getstate__(self) -> tuple:
        """Serialise most bin indices as a single byte, since reading blocks is slower than building histograms."""
        return (
            self.number,
            self._narrow_bins,
            self.binned.dtype,
            self.labels,
            np.packbits(self.held_out),
        )

    def __setstate__(self, state: tuple) -> None:
        number, narrow_bins, dtype, labels, held_out = state
        binned = np.empty((len(narrow_bins), len(labels)), dtype)
        for feature, (offsets, min_bin, gap) in zip(binned, narrow_bins, strict=True):
            feature[:] = offsets
            feature += min_bin
            if gap:
                feature += (offsets == offsets.max()) * gap
        held_out = np.unpackbits(held_out, count=len(labels)).view(bool)
        vars(self).update(
            number=number,
            binned=binned,
            labels=labels,
            held_out=held_out,
            _narrow_bins=narrow_bins,
        )

    @cached_property
    def _narrow_bins(self) -> list[tuple]:
        """Compressed bins per feature: (offsets from the minimum bin, minimum bin, gap removed below the maximum)."""
        compressed = []
        for feature in self.binned:
            min_bin, max_bin = feature.min(), feature.max()
            cap = feature[feature < max_bin].max() + 1 if min_bin < max_bin else max_bin
            compressed.append(
                (
                    downcast_unsigned(np.minimum(feature, cap) - min_bin),
                    min_bin,
                    max_bin - cap,
                )
            )
        return compressed


def blocks(examples: DataFrame, rows: int, bins: Bins, margins: int = 0) -> RDD:
    """Pack examples into an RDD of blocks.

    Rows are partitioned and sorted by ID only, so a given seed produces the same model for any input partitioning.

    Task startup costs more than scanning a block, so blocks are coalesced into one partition per core. Each core
    gets several if the examples, with the ``margins`` values kept per example during training, would exceed a
    task's memory budget.
    """
    spark = examples.sparkSession
    ship_package(spark)

    def pack_partition(
        partition_id: int, partition: Iterator[Row]
    ) -> Iterator[ExampleBlock]:
        if columns := [np.array(values) for values in zip(*partition, strict=True)]:
            scaled, codes, labels, held_out = columns
            yield ExampleBlock(
                partition_id,
                bins.of(scaled, codes),
                downcast_unsigned(labels),
                held_out,
            )

    # A block is scanned once per tree level, so keep it small enough to fit in the CPU cache.
    partitioned_df = examples.repartition(
        math.ceil(24 * rows / rows_per_task(spark)), "example_id"
    )
    held_out = "held_out" if "held_out" in examples.columns else "false"
    sorted_df = partitioned_df.sortWithinPartitions("example_id").selectExpr(
        "scaled", "codes", "label", held_out
    )
    cores = spark.sparkContext.defaultParallelism
    row_bytes = 2 * (len(bins.indicators) + len(bins.thresholds) + 1)
    tasks_per_core = math.ceil(
        rows
        * (row_bytes + 8 * margins)
        / (cores * _TASK_ROW_BYTES * rows_per_task(spark))
    )
    return (
        checkpoint(sorted_df)
        .rdd.mapPartitionsWithIndex(pack_partition)
        .coalesce(cores * tasks_per_core)
    )


def get_node_paths(split: np.ndarray, nodes: np.ndarray) -> Paths:
    """Return the paths from the root to ``nodes``, which must all be at the same depth."""
    internal_nodes = np.flatnonzero(split != LEAF)
    paths = []
    while nodes.any():
        parents = internal_nodes[(nodes - 1) // 2]
        xor_mask = (255 * (nodes % 2)).astype(np.uint8)[:, None]
        nodes, parent_indices = np.unique(parents, return_inverse=True)
        paths.append((parent_indices, split[parents], xor_mask))
    return paths[::-1]


def to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def downcast_unsigned(counts: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned dtype that holds them."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _quantile_thresholds(
    values: np.ndarray, weights: np.ndarray, count: int
) -> list[float]:
    """Return up to ``count`` midpoints between adjacent values that approximate evenly spaced weighted quantiles."""
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = ((distinct[:-1] + distinct[1:]) / 2).tolist()
    if len(midpoints) <= count:
        return midpoints
    cum_weights = np.cumsum(np.bincount(inverse, weights)).tolist()
    thresholds = []
    for midpoint, cum_weight, next_cum_weight in zip(
        midpoints, cum_weights, cum_weights[1:], strict=False
    ):
        target_weight = cum_weights[-1] / (count + 1) * (len(thresholds) + 1)
        if abs(cum_weight - target_weight) < abs(next_cum_weight - target_weight):
            thresholds.append(midpoint)
    return thresholds
