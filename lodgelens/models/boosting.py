"""One-vs-rest gradient boosting that runs a single Spark job per tree level for all classes.

The model matches Spark ML's ``GBTClassifier``: a regression tree fitted to labels -1 and 1, followed by trees fitted
to the logistic loss gradient. Examples and margins stay in their partitions; only histograms are transferred.
Multiple models trained on the same examples, such as hyperparameter search candidates, also share these jobs.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel

from lodgelens import presets
from lodgelens.models.trees import (
    LEAF,
    MIN_GAIN,
    Bins,
    ExampleBlock,
    TreeRouter,
    Tree,
    downcast_unsigned,
    get_node_paths,
)

# A block and its margins, indexed by class and row.
ScoredBlock = tuple[ExampleBlock, np.ndarray]

# A block and the margins of each model that is still training.
Shared = tuple[ExampleBlock, dict[int, np.ndarray]]

# Maps each class to its partial tree's splits and the nodes on the deepest level that need histograms.
HistogramRequests = Mapping[int, tuple[np.ndarray, np.ndarray]]

# A histogram's non-empty (node, bin) cells and their sums: target, weight and, if needed, row count.
SparseHistogram = tuple[np.ndarray, np.ndarray]

# Checkpoint sparingly, since each checkpoint copies all examples and margins.
_CHECKPOINT_ROUNDS = 25

# Above this partition count, histograms are merged on the executors before reaching the driver.
_DIRECT_PARTITIONS = 32


@dataclass(frozen=True)
class Boosting:
    bins: Bins
    class_weights: Sequence[float]
    max_depth: int = 5
    learning_rate: float = 0.05
    min_leaf: int = 1
    row_share: float = 1.0
    feature_share: float = 1.0
    rounds: int = 200

    @cached_property
    def _weights(self) -> np.ndarray:
        return _quantize(np.array(self.class_weights))

    @cached_property
    def _counts_rows(self) -> bool:
        """Whether row counts are needed. Unless all weights are 1, their sum only shows whether a leaf is empty."""
        return self.min_leaf > 1 and bool((self._weights != 1).any())

    @cached_property
    def _least_leaf(self) -> float:
        """The minimum leaf size, measured by the last histogram statistic (row count or weight)."""
        return (
            self.min_leaf
            if self.min_leaf > 1
            else self._weights[self._weights > 0].min()
        )

    def _histograms(
        self,
        requests: HistogramRequests,
        round_idx: int,
        blocks: ScoredBlock | Iterator[ScoredBlock],
    ) -> dict[int, SparseHistogram]:
        """Aggregate per-class histograms for the requested nodes over all blocks. Runs within a task."""
        # Pack target and weight into a complex number to sum both in one pass.
        sums = {
            label: np.zeros(len(nodes) * self.bins.count, complex)
            for label, (_, nodes) in requests.items()
        }
        counts = {
            label: np.zeros((int(self._counts_rows), len(class_sums)))
            for label, class_sums in sums.items()
        }
        paths_by_label = {
            label: get_node_paths(*request) for label, request in requests.items()
        }
        for block, margins in [blocks] if isinstance(blocks, tuple) else blocks:
            router = TreeRouter(self.bins, block.binned)
            is_sampled = ~block.held_out
            if self.row_share < 1:
                rng = np.random.default_rng([presets.SEED, 0, round_idx, block.number])
                is_sampled &= rng.random(len(is_sampled), np.float32) < self.row_share
            for label, paths in paths_by_label.items():
                rows, node_indices = router.locate(paths, is_sampled)
                cell_offsets = node_indices * self.bins.count
                labels = block.labels.take(rows)

                sign = 2.0 * (labels == label) - 1
                weight = self._weights.take(labels)
                target = (
                    2 * (sign - np.tanh(margins[label].take(rows)))
                    if round_idx
                    else sign
                )
                row_stats = np.empty(len(rows), complex)
                row_stats.real, row_stats.imag = _quantize(weight * target), weight
                for feature in block.binned:
                    cells = cell_offsets + feature.take(rows)
                    np.add.at(sums[label], cells, row_stats)
                    if self._counts_rows:
                        np.add.at(counts[label][0], cells, 1.0)
        histograms = {}
        for label, class_sums in sums.items():
            nonempty = np.flatnonzero(class_sums.imag > 0)
            stats = class_sums.take(nonempty)
            histograms[label] = downcast_unsigned(nonempty), np.vstack(
                [stats.real, stats.imag, counts[label][:, nonempty]]
            )
        return histograms

    def _held_out_loss(self, scored_block: ScoredBlock) -> np.ndarray:
        block, margins = scored_block
        labels = block.labels[block.held_out]
        signs = 2.0 * (labels == np.arange(len(margins))[:, None]) - 1
        losses = np.logaddexp(0, -2 * signs * margins[:, block.held_out])
        return (losses * np.take(self.class_weights, labels)).sum(axis=1)


def train_boosted_trees(
    blocks: RDD, models: Sequence[Boosting], stops_early: bool
) -> list[list[list[Tree]]]:
    """Train and return each model's trees by class. With ``stops_early``, a class stops when its validation loss rises.

    Each job adds a level to each model regardless of its round, so shallow trees need not wait for the deepest.
    """
    bins = models[0].bins
    n_classes = len(models[0].class_weights)
    n_models = len(models)
    states = [_BoosterState(settings, stops_early) for settings in models]
    scored_rdd = blocks.map(
        lambda block: (
            block,
            {i: np.zeros((n_classes, len(block.labels))) for i in range(n_models)},
        )
    )
    cached_rdds = [scored_rdd.persist(StorageLevel.MEMORY_AND_DISK)]
    broadcasts = []
    try:
        while active := {i: state for i, state in enumerate(states) if state.request}:
            # Updating margins persists every block again, so defer it until at least half of the models need it.
            while 2 * len(
                requests := {
                    i: state.request for i, state in active.items() if state.request
                }
            ) > len(active):
                partial_stats = scored_rdd.mapPartitions(
                    partial(_compute_partition_stats, requests)
                )
                merge_on_driver = scored_rdd.getNumPartitions() <= _DIRECT_PARTITIONS
                partial_stats = (
                    partial_stats.collect()
                    if merge_on_driver
                    else [partial_stats.treeReduce(_merge)]
                )
                for i in requests:
                    states[i].advance([stats[i] for stats in partial_stats])
            new_trees = {
                i: {} if i in requests else state.end_round()
                for i, state in active.items()
            }
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            broadcasts.append(
                blocks.context.broadcast(
                    {i: new_trees[i] for i in active if states[i].request}
                )
            )
            scored_rdd = scored_rdd.map(partial(_update_margins, bins, broadcasts[-1]))
            cached_rdds.append(scored_rdd.persist(StorageLevel.MEMORY_AND_DISK))
            if len(broadcasts) % _CHECKPOINT_ROUNDS == 1:
                scored_rdd.checkpoint()
    finally:
        for resource in cached_rdds:
            resource.unpersist()
        for resource in broadcasts:
            resource.destroy()
    return [state.best for state in states]


@dataclass(frozen=True)
class _StatsRequest:
    """The statistics one model needs for its next training step."""

    settings: Boosting
    round_no: int
    wanted: HistogramRequests
    needs_loss: bool

    def answer(self, blocks: Iterable[ScoredBlock]) -> "_Answer":
        losses = {}

        def iter_and_record_losses() -> Iterator[ScoredBlock]:
            for block, margins in blocks:
                if self.needs_loss:
                    losses[block.number] = self.settings._held_out_loss(
                        (block, margins)
                    )
                yield block, margins

        return _Answer(
            self.settings._histograms(
                self.wanted, self.round_no, iter_and_record_losses()
            ),
            losses,
        )


@dataclass(frozen=True)
class _Answer:
    """Statistics for a set of blocks: histogram ``cells`` by class and validation ``losses`` by block."""

    cells: Mapping[int, SparseHistogram]
    losses: dict[int, np.ndarray]


class _BoosterState:
    """One model's training state: the completed trees of each class and the current round's partial trees."""

    def __init__(self, settings: Boosting, stops_early: bool):
        n_classes = len(settings.class_weights)
        self.boosters = [[] for _ in range(n_classes)]
        self._settings = settings
        self._stops_early = stops_early
        self._round_no = 0
        self._best_loss = np.full(n_classes, np.inf)
        self._best_rounds = np.full(n_classes, settings.rounds)
        self._saplings = self._planted(range(n_classes))
        self._needs_loss = False

    @property
    def best(self) -> list[list[Tree]]:
        return [
            trees[:n_rounds]
            for trees, n_rounds in zip(self.boosters, self._best_rounds, strict=True)
        ]

    @property
    def request(self) -> _StatsRequest | None:
        """The next statistics request, or ``None`` once this round's trees are complete.

        The previous round's validation loss is requested together with the first tree level.
        """
        requests = {
            label: (builder.tree.split, builder.counted)
            for label, builder in self._saplings.items()
            if len(builder.counted)
        }
        if not requests and not self._needs_loss:
            return None
        return _StatsRequest(self._settings, self._round_no, requests, self._needs_loss)

    def advance(self, results: Sequence[_Answer]) -> None:
        if self._needs_loss:
            loss = sum(
                block_loss
                for _, block_loss in sorted(
                    item for result in results for item in result.losses.items()
                )
            )
            self._saplings = {
                i: builder
                for i, builder in self._saplings.items()
                if loss[i] <= self._best_loss[i]
            }
            self._best_rounds[loss < self._best_loss] = self._round_no
            self._best_loss, self._needs_loss = np.minimum(loss, self._best_loss), False
        for label in self._saplings.keys() & results[0].cells.keys():
            self._saplings[label].add_level([result.cells[label] for result in results])

    def end_round(self) -> dict[int, Tree]:
        """Append this round's trees to the boosters and return them by class."""
        step_size = self._settings.learning_rate if self._round_no else 1.0
        new_trees = {
            label: Tree(builder.tree.split, step_size * builder.tree.value)
            for label, builder in self._saplings.items()
        }
        for label, tree in new_trees.items():
            self.boosters[label].append(tree)
        self._round_no += 1
        self._saplings, self._needs_loss = self._planted(
            new_trees
        ), self._stops_early and bool(new_trees)
        return new_trees

    def _planted(self, labels: Iterable[int]) -> dict[int, "_Sapling"]:
        if self._round_no >= self._settings.rounds:
            return {}
        return {
            label: _Sapling(self._settings, self._round_no, label) for label in labels
        }


class _Sapling:
    """A level-wise tree builder that uses histogram subtraction.

    Only the smaller of two siblings is ``counted``; the other's histogram is derived from their parent's.
    """

    def __init__(self, settings: Boosting, round_idx: int, label: int):
        self.tree = Tree(np.array([LEAF]), np.zeros(1))
        self.counted = np.array([0])
        self._is_open = np.array([True])
        self._settings = settings
        self._depth = 0
        self._parents = None
        self._draws = np.random.default_rng([presets.SEED, 1, round_idx, label])

    def add_level(self, parts: Sequence[SparseHistogram]) -> None:
        """Split the nodes on the deepest level, choosing the splits that maximize variance reduction."""
        bins = self._settings.bins
        min_leaf = self._settings._least_leaf
        histogram = self._level_histogram(parts)
        level_size, (n_stats, n_nodes, _) = len(self._is_open), histogram.shape
        total = histogram.sum(axis=2) / (len(bins.indicators) + len(bins.thresholds))
        numeric_cumsum = (
            histogram[..., bins.width : -1]
            .reshape(n_stats, n_nodes, -1, bins.per_number)
            .cumsum(axis=3)
        )
        left = np.concatenate(
            [
                histogram[..., : bins.width],
                numeric_cumsum.reshape(n_stats, n_nodes, -1),
            ],
            axis=2,
        )

        is_valid = (
            (left[-1] >= min_leaf)
            & (left[-1] <= total[-1, :, None] - min_leaf)
            & self._offered()
        )
        valid_splits = np.flatnonzero(is_valid)
        gain = np.zeros(left.shape[1:])
        left_sums = left[:2].reshape(2, -1).take(valid_splits, axis=1)
        right_sums = (
            total[:2].repeat(np.count_nonzero(is_valid, axis=1), axis=1) - left_sums
        )
        gain.put(
            valid_splits,
            np.square(left_sums[0] / left_sums[1] - right_sums[0] / right_sums[1])
            * left_sums[1]
            * right_sums[1],
        )
        best_split = np.where(
            gain.max(axis=1) > MIN_GAIN * total[1] ** 2, gain.argmax(axis=1), LEAF
        )
        if self._depth == self._settings.max_depth:
            best_split[:] = LEAF

        split_nodes = np.flatnonzero(best_split != LEAF)
        best_left = left[:, split_nodes, best_split[split_nodes]]
        child_stats = np.stack([best_left, total[:, split_nodes] - best_left], axis=2)
        values = (
            self.tree.value
            if self._depth
            else total[0] / np.where(total[1] > 0, total[1], 1)
        )
        splits = np.append(self.tree.split, np.full(2 * len(split_nodes), LEAF))
        splits[len(values) - level_size + np.flatnonzero(self._is_open)] = best_split
        self.tree = Tree(splits, np.append(values, child_stats[0] / child_stats[1]))

        self._depth += 1
        is_splittable = (child_stats[-1] >= 2 * min_leaf) & (
            self._depth < self._settings.max_depth
        )
        active_pairs = np.flatnonzero(is_splittable.any(axis=1))
        self._is_open, self._parents = is_splittable.ravel(), histogram.take(
            split_nodes[active_pairs], axis=1
        )
        self.counted = (
            len(values)
            + 2 * active_pairs
            + child_stats[-1, active_pairs].argmin(axis=1)
        )

    def _level_histogram(self, parts: Sequence[SparseHistogram]) -> np.ndarray:
        """Return the histogram of the deepest level's splittable nodes, indexed by statistic, node and bin."""
        n_stats = len(parts[0][1])
        n_nodes = len(self.counted)
        cells, stats = (
            np.concatenate(arrays, axis=-1) for arrays in zip(*parts, strict=True)
        )
        cells, n_cells = cells.astype(int), n_nodes * self._settings.bins.count
        histogram = np.array(
            [np.bincount(cells, stat, n_cells) for stat in stats], float
        ).reshape(n_stats, n_nodes, -1)
        if not self._depth:
            return histogram
        positions = self.counted - (len(self.tree.split) - len(self._is_open))
        splittable = np.flatnonzero(self._is_open)
        pair_indices = np.searchsorted(positions // 2, splittable // 2)
        sibling_histograms = np.concatenate(
            [histogram, self._parents - histogram], axis=1
        )
        return sibling_histograms.take(
            pair_indices + n_nodes * (positions[pair_indices] != splittable), axis=1
        )

    def _offered(self) -> np.ndarray | bool:
        """Return a mask of candidate splits, subsampling the feature vector independently for each splittable node."""
        bins = self._settings.bins
        feature_fraction = self._settings.feature_share
        if feature_fraction == 1:
            return True
        random_ranks = self._draws.permuted(
            np.tile(np.arange(bins.vector_length), (len(self._is_open), 1)), axis=1
        )
        is_sampled = random_ranks[self._is_open] < math.ceil(
            feature_fraction * bins.vector_length
        )
        return np.hstack(
            [
                is_sampled[:, : bins.width],
                is_sampled[:, bins.width :].repeat(bins.per_number, axis=1),
            ]
        )


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to multiples of 2**-24 so sums are exact and trees do not depend on addition or subtraction order."""
    return np.rint(values * 2**24) / 2**24


def _compute_partition_stats(
    asked: Mapping[int, _StatsRequest], partition: Iterable[Shared]
) -> Iterator[dict[int, _Answer]]:
    """Aggregate each model's requested statistics over the partition's blocks. Runs within a task."""
    # A single model reads each block once, so blocks can be streamed without materializing the partition.
    partition = list(partition) if len(asked) > 1 else partition
    yield {
        i: request.answer((block, margins[i]) for block, margins in partition)
        for i, request in asked.items()
    }


def _update_margins(bins: Bins, grown: Broadcast, shared: Shared) -> Shared:
    """Add the predictions of new trees, keyed by model and class, to a block's margins. Runs within a task.

    Margins of models missing from ``grown`` are dropped.
    """
    block = shared[0]
    margins = {i: shared[1][i].copy() for i in grown.value}
    router = TreeRouter(bins, block.binned)
    for i, trees in grown.value.items():
        for label, tree in trees.items():
            margins[i][label] += router.predict(tree)
    return block, margins


def _merge(
    first: Mapping[int, _Answer], second: Mapping[int, _Answer]
) -> dict[int, _Answer]:
    merged = {}
    for i, result in first.items():
        cells = {
            label: _merge_histograms(hist, second[i].cells[label])
            for label, hist in result.cells.items()
        }
        merged[i] = _Answer(cells, result.losses | second[i].losses)
    return merged


def _merge_histograms(
    first: SparseHistogram, second: SparseHistogram
) -> SparseHistogram:
    cells, stats = (
        np.concatenate(arrays, axis=-1) for arrays in zip(first, second, strict=True)
    )
    unique_cells, inverse = np.unique(cells, return_inverse=True)
    return unique_cells, np.array([np.bincount(inverse, stat) for stat in stats], float)
