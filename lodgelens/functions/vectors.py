"""Distance computation and k-d tree pruning for nearest-neighbour search over encoded examples within a task.

A *cost* is a Minkowski distance before taking the root: the sum of ``|difference| ** power`` over all dimensions.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import iadd

import numpy as np
import pyarrow as pa

# Bounding boxes track one-hot indicators by index modulo this value; a collision only loosens the lower bound.
INDICATOR_SLOTS = 1024

# Costs are ranked at nine decimals, so a candidate within this margin of the k-th neighbour may still tie with it.
TIE_MARGIN = 2e-9

_LEAF_ROWS = 256
_TILE_ENTRIES = 2**15

# Prefilter quantisation levels per numeric feature, and the minimum query count that amortises its lookup tables.
_PREFILTER_LEVELS = 64
_MIN_PREFILTER_QUERIES = 100
_PREFILTER_TILE_ENTRIES = 2**16
_PREFILTER_PAIRS = 2**13
_PREFILTER_LEAVES = 64


@dataclass(frozen=True)
class Points:
    """Vectors as dense ``numbers`` plus sparse ``codes`` and ``weights`` of shape (row, entry, text feature)."""

    numbers: np.ndarray
    codes: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, table: pa.Table, num_numeric_features: int, num_text_features: int
    ) -> "Points":
        numbers, codes, weights = (
            table[name].combine_chunks().flatten().to_numpy()
            for name in ("scaled", "codes", "code_weights")
        )
        shape = (
            len(table),
            codes.size // max(len(table) * num_text_features, 1),
            num_text_features,
        )
        return cls(
            numbers.reshape(len(table), num_numeric_features),
            codes.reshape(shape),
            weights.reshape(shape),
        )

    def __getitem__(self, rows: np.ndarray) -> "Points":
        return Points(
            *(
                array.take(rows, axis=0)
                for array in (self.numbers, self.codes, self.weights)
            )
        )

    def axes(self) -> np.ndarray:
        """Return the coordinates a tree can split on: the numeric features, then one code per text feature."""
        return np.hstack([self.numbers, self.codes.max(axis=1, initial=-1)])

    def costs_to(self, others: "Points", power: int) -> np.ndarray:
        """Return the pairwise cost matrix between these points and ``others``."""
        self_codes, self_weights = (
            a.reshape(len(self.numbers), -1) for a in (self.codes, self.weights)
        )
        codes, weights = (
            a.reshape(len(others.numbers), -1) for a in (others.codes, others.weights)
        )
        unique_codes, inverse = np.unique(
            np.append(codes, np.iinfo(codes.dtype).max), return_inverse=True
        )
        dense_weights = np.zeros((len(unique_codes), len(codes)))
        np.add.at(
            dense_weights,
            (inverse[:-1].reshape(codes.shape), np.arange(len(codes))[:, None]),
            weights,
        )

        # The indicator cost is the sum of both vectors' norms (raised to ``power``) minus twice their overlap.
        costs = np.zeros((len(self_codes), len(codes)))
        for code, weight in zip(self_codes.T, self_weights.T, strict=True):
            idx = np.searchsorted(unique_codes, code)
            matched = dense_weights[np.where(unique_codes[idx] == code, idx, -1)]
            costs += (np.multiply if power == 2 else np.minimum)(
                matched, weight[:, None], out=matched
            )
        costs *= -2
        costs += np.add.outer(
            (self_weights**power).sum(axis=1), (weights**power).sum(axis=1)
        )

        diff = np.empty_like(costs)
        for self_values, other_values in zip(
            self.numbers.T, np.ascontiguousarray(others.numbers.T), strict=True
        ):
            np.subtract.outer(self_values, other_values, out=diff)
            costs += (np.square if power == 2 else np.abs)(diff, out=diff)
        return costs

    def paired_costs(self, others: "Points", power: int) -> np.ndarray:
        """Return the row-wise costs between these points and ``others``, i.e. the diagonal of ``costs_to``."""
        n, num_entries, num_features = self.codes.shape
        costs = np.zeros(n)
        for entry, feature in np.ndindex(num_entries, num_features):
            other_entries = zip(
                others.codes[:, :, feature].T,
                others.weights[:, :, feature].T,
                strict=True,
            )
            matched = sum(
                weight * (code == self.codes[:, entry, feature])
                for code, weight in other_entries
            )
            costs += (np.multiply if power == 2 else np.minimum)(
                matched, self.weights[:, entry, feature]
            )
        costs *= -2
        costs += sum(self.weights.reshape(n, -1).T ** power) + sum(
            others.weights.reshape(n, -1).T ** power
        )
        for feature_cost in (np.square if power == 2 else np.abs)(
            self.numbers - others.numbers
        ).T:
            costs += feature_cost
        return costs


class LowerBoundPrefilter:
    """Prunes query-point pairs using lower bounds on their costs, stored as 16-bit integers.

    Queries are quantised into a few levels per feature. Each feature's minimum cost is computed once per level,
    so a query's bounds are a sum of lookup table rows, as in the VA-file of Weber et al. (1998).
    """

    def __init__(self, queries: Points, power: int):
        self._power = power
        self._ranges = []
        self._slots = []
        levels = []
        for values in queries.numbers.T:
            ordered = np.sort(values)
            low = np.unique(ordered)
            if len(low) > _PREFILTER_LEVELS:
                low = np.union1d(
                    *(
                        array[:: 2 * len(array) // _PREFILTER_LEVELS + 1]
                        for array in (ordered, low)
                    )
                )
            levels.append(np.searchsorted(low, values, "right") - 1)
            self._ranges.append(
                (
                    low,
                    ordered[
                        np.append(np.searchsorted(ordered, low[1:]), len(ordered)) - 1
                    ],
                )
            )
        for codes, weights in zip(queries.codes.T, queries.weights.T, strict=True):
            # Slot -1 means no indicator. Slot -2 means an interpolated (not one-hot) value, whose lower bound is 0.
            is_interpolated = (weights[0] != (codes[0] >= 0)) | weights[1:].any(axis=0)
            slots, level = np.unique(
                np.where(is_interpolated, -2, _slots(codes[0])), return_inverse=True
            )
            levels.append(level)
            self._slots.append(slots)
        self._levels = np.column_stack(levels).astype(np.uint16)

    def pairs(
        self,
        rows: np.ndarray,
        max_cost: np.ndarray,
        points: Points,
        sizes: Sequence[int],
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of candidate pairs as (query rows, groups, lower bounds), preserving row order.

        Groups are consecutive slices of ``points`` with the given ``sizes``. Every group that has a point within
        a row's ``max_cost`` is included.
        """
        uint16_max = np.iinfo(np.uint16).max
        max_cost = max_cost[rows] + TIE_MARGIN
        cap = uint16_max // self._levels.shape[1]
        scale = cap / np.clip(2 * np.median(max_cost), 1e-3, 1e3)
        tables = list(
            self._tables(
                points, sizes, lambda cost: np.fmin(cost * scale, cap).astype(np.uint16)
            )
        )
        cutoffs = np.fmin(max_cost * scale + 1, uint16_max).astype(np.uint16)
        levels = self._levels.take(rows, axis=0).T

        step = max(1, _PREFILTER_TILE_ENTRIES // len(sizes))
        index_buffer = []
        bound_buffer = []
        for start in range(0, len(rows), step):
            terms = (
                table.take(idx[start : start + step], axis=0)
                for table, idx in zip(tables, levels, strict=True)
            )
            bounds = reduce(iadd, terms)
            candidates = np.flatnonzero(bounds <= cutoffs[start : start + step, None])
            index_buffer.append(candidates + start * len(sizes))
            bound_buffer.append(bounds.take(candidates))
            if sum(map(len, index_buffer)) >= (
                _PREFILTER_PAIRS if start + step < len(rows) else 1
            ):
                row, group = np.divmod(np.concatenate(index_buffer), len(sizes))
                yield rows[row], group, (np.concatenate(bound_buffer) - 1.0) / scale
                index_buffer, bound_buffer = [], []

    def _tables(
        self, points: Points, sizes: Sequence[int], quantise: Callable
    ) -> Iterator[np.ndarray]:
        """Yield one lookup table per feature with the minimum cost from each level to each group."""
        starts = np.cumsum(sizes) - sizes
        group = np.arange(len(sizes)).repeat(sizes)

        def agg(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
            return np.ascontiguousarray(
                (
                    values
                    if len(sizes) == len(group)
                    else ufunc.reduceat(values, starts)
                ).T
            )

        ranges = zip(
            self._ranges,
            agg(np.minimum, points.numbers),
            agg(np.maximum, points.numbers),
            strict=True,
        )
        for (level_low, level_high), low, high in ranges:
            gap = np.maximum(level_low[:, None] - high, low - level_high[:, None]).clip(
                0, np.inf
            )
            yield quantise(gap**self._power)
        min_norms = agg(np.minimum, (points.weights**self._power).sum(axis=1))
        for slots, codes, min_norm in zip(
            self._slots, points.codes.T, min_norms, strict=True
        ):
            bounds_by_kind = quantise(np.array([0 * min_norm, min_norm, min_norm + 1]))
            table = bounds_by_kind.take(slots.clip(max=0) + 2, axis=0)
            for point_slots in _slots(codes):
                level = np.searchsorted(slots, point_slots).clip(max=len(slots) - 1)
                is_shared = (slots[level] == point_slots) & (point_slots >= 0)
                table[level[is_shared], group[is_shared]] = 0
            yield table


@dataclass(frozen=True)
class Box:
    """Bounding box of a set of points: numeric ranges, indicators present and minimum norm per text feature."""

    low: np.ndarray
    high: np.ndarray
    occurs: np.ndarray
    least_size: np.ndarray

    @classmethod
    def spanning(
        cls,
        low: Sequence[float],
        high: Sequence[float],
        codes: Sequence[int],
        min_norms: Sequence[float],
    ):
        codes = np.asarray(codes, dtype=int)
        slot_mask = (
            np.bincount(codes[codes >= 0] % INDICATOR_SLOTS, minlength=INDICATOR_SLOTS)
            > 0
        )
        return cls(np.asarray(low), np.asarray(high), slot_mask, np.asarray(min_norms))

    def __or__(self, other: "Box") -> "Box":
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return Box(
            low,
            high,
            self.occurs | other.occurs,
            np.minimum(self.least_size, other.least_size),
        )

    def least_cost(self, points: Points, power: int) -> np.ndarray:
        """Return a lower bound on the cost from each point to any point in the box."""
        gap = np.abs(points.numbers - np.clip(points.numbers, self.low, self.high))
        is_shared = self.occurs[points.codes % INDICATOR_SLOTS] & (points.codes >= 0)
        unmatched_cost = (points.weights**power * ~is_shared).sum(axis=(1, 2))
        return (
            (gap**power).sum(axis=1)
            + unmatched_cost
            + ~is_shared.any(axis=1) @ self.least_size
        )


class KDTree:
    """One k-d tree per group of rows. Nodes have integer ids, and group ``g`` is rooted at node ``g``."""

    def __init__(self, points: Points, groups: Sequence[np.ndarray], leaf_rows: int):
        self.cuts: dict[int, tuple[int, float, int]] = {}
        self.boxes: dict[int, Box] = {}
        coords, node_rows = points.axes(), list(groups)
        for node, rows in enumerate(node_rows):
            if len(rows) > leaf_rows and (
                split := _find_best_split(coords[rows], points.numbers.shape[1])
            ):
                is_left = coords[rows, split[0]] <= split[1]
                self.cuts[node] = (*split, len(node_rows))
                node_rows += [rows[is_left], rows[~is_left]]

    def sort(
        self, points: Points, roots: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Assign points to leaves and yield each non-empty leaf with its row indices."""
        coords = points.axes()
        stack = [
            (int(root), np.flatnonzero(roots == root)) for root in np.unique(roots)
        ]
        while stack:
            node, rows = stack.pop()
            if len(rows) and node in self.cuts:
                axis, threshold, left = self.cuts[node]
                is_left = coords[rows, axis] <= threshold
                stack += [(left, rows[is_left]), (left + 1, rows[~is_left])]
            elif len(rows):
                yield node, rows

    def cover(self, leaf_boxes: Mapping[int, Box]) -> None:
        """Compute each node's bounding box by merging the leaf boxes bottom-up."""
        self.boxes = dict(leaf_boxes)
        for node, (_, _, left) in reversed(self.cuts.items()):
            self.boxes[node] = self.boxes[left] | self.boxes[left + 1]

    def reach(
        self, points: Points, root: int, radius: np.ndarray, power: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the rows within ``radius`` of its bounding box. Radii may shrink between yields."""
        stack = [(root, np.arange(len(radius)))]
        while stack:
            node, rows = stack.pop()
            rows = rows[
                self.boxes[node].least_cost(points[rows], power)
                <= radius[rows] + TIE_MARGIN
            ]
            if len(rows) and node in self.cuts:
                stack += [(self.cuts[node][2] + side, rows) for side in (0, 1)]
            elif len(rows):
                yield node, rows


def find_k_nearest(
    queries: Points,
    candidates: Points,
    max_cost: np.ndarray,
    k: int,
    power: int,
    radius_factor: np.ndarray | float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query rows, candidate rows, costs) for each query's ``k`` nearest neighbours within ``max_cost``.

    Results are sorted by query, with ties broken by the lowest candidate row. ``max_cost`` is tightened in place to
    the cost of the k-th neighbour. Leaves beyond ``radius_factor * max_cost`` are pruned; a factor of 1 is exact.
    """
    results = [(np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0))]
    if not len(candidates.numbers):
        return results[0]
    tree = KDTree(candidates, [np.arange(len(candidates.numbers))], _LEAF_ROWS)
    rows_by_leaf = dict(tree.sort(candidates, np.zeros(len(candidates.numbers))))
    points_by_leaf = {leaf: candidates[rows] for leaf, rows in rows_by_leaf.items()}
    tree.cover(
        {leaf: _bounding_box(points, power) for leaf, points in points_by_leaf.items()}
    )

    top_k_costs = np.repeat(max_cost[:, None], k, axis=1)
    radius_factor = np.broadcast_to(radius_factor, max_cost.shape)
    radius = max_cost * radius_factor
    query_leaf = np.empty(len(max_cost), dtype=int)
    prefilter = (
        LowerBoundPrefilter(queries, power)
        if len(max_cost) >= _MIN_PREFILTER_QUERIES
        else None
    )

    def tighten_bounds(rows: np.ndarray, costs: np.ndarray) -> None:
        top_k_costs[rows] = np.partition(
            np.hstack([top_k_costs[rows], costs]), k - 1, axis=1
        )[:, :k]
        max_cost[rows] = top_k_costs[rows, -1]
        radius[rows] = max_cost[rows] * radius_factor[rows]

    def search_brute_force(leaf: int, rows: np.ndarray) -> None:
        step = max(1, _TILE_ENTRIES // len(rows_by_leaf[leaf]))
        for tile in (rows[start : start + step] for start in range(0, len(rows), step)):
            costs = queries[tile].costs_to(points_by_leaf[leaf], power)
            has_match = costs.min(axis=1) <= max_cost[tile] + TIE_MARGIN
            tile, costs = tile[has_match], costs[has_match]
            tighten_bounds(tile, costs)
            row, point = np.nonzero(costs <= max_cost[tile, None] + TIE_MARGIN)
            results.append((tile[row], rows_by_leaf[leaf][point], costs[row, point]))

    def search_prefiltered(leaf: int, rows: np.ndarray) -> None:
        for query, point, _ in prefilter.pairs(
            rows, max_cost, points_by_leaf[leaf], np.ones_like(rows_by_leaf[leaf])
        ):
            cost = queries[query].paired_costs(points_by_leaf[leaf][point], power)
            matches = np.flatnonzero(cost <= max_cost[query] + TIE_MARGIN)
            query = query[matches]
            point = point[matches]
            cost = cost[matches]
            tighten_bounds(*_k_smallest_costs(query, cost, k))
            matches = np.flatnonzero(cost <= max_cost[query] + TIE_MARGIN)
            results.append(
                (query[matches], rows_by_leaf[leaf][point[matches]], cost[matches])
            )

    def search_leaf(leaf: int, rows: np.ndarray) -> None:
        use_prefilter = (
            len(rows) >= _MIN_PREFILTER_QUERIES
            and np.isfinite(max_cost[rows]).mean() > 0.9
        )
        (search_prefiltered if use_prefilter else search_brute_force)(leaf, rows)

    for leaf, rows in tree.sort(queries, np.zeros(len(max_cost))):
        query_leaf[rows] = leaf
        search_leaf(
            leaf,
            rows[
                tree.boxes[leaf].least_cost(queries[rows], power)
                <= radius[rows] + TIE_MARGIN
            ],
        )
    if prefilter and radius_factor.min() == 1:
        candidate_leaves = _iter_candidate_leaves(
            prefilter, candidates, rows_by_leaf, max_cost
        )
    else:
        candidate_leaves = tree.reach(queries, 0, radius, power)
    for leaf, rows in candidate_leaves:
        search_leaf(leaf, rows[query_leaf[rows] != leaf])

    query, point, cost = map(np.concatenate, zip(*results, strict=True))
    order = np.flatnonzero(cost <= max_cost[query] + TIE_MARGIN)
    order = order[np.lexsort((point[order], cost[order].round(9), query[order]))]
    order = order[
        np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k
    ]
    return query[order], point[order], np.maximum(cost[order], 0.0)


def _iter_candidate_leaves(
    prefilter: LowerBoundPrefilter,
    candidates: Points,
    rows_by_leaf: Mapping[int, np.ndarray],
    max_cost: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf with the query rows that may be within ``max_cost`` of it. Bounds may shrink between yields."""
    for leaves in np.array_split(
        list(rows_by_leaf), len(rows_by_leaf) // _PREFILTER_LEAVES + 1
    ):
        groups = [rows_by_leaf[leaf] for leaf in leaves]
        points = candidates[np.concatenate(groups)]
        sizes = list(map(len, groups))
        batches = prefilter.pairs(
            np.arange(len(max_cost), dtype=np.int32), max_cost, points, sizes
        )
        if batches := [
            (rows, group.astype(np.uint8), bounds) for rows, group, bounds in batches
        ]:
            rows, group, bounds = map(np.concatenate, zip(*batches, strict=True))
            for group_id, leaf in enumerate(leaves.tolist()):
                pair_idx = np.flatnonzero(group == group_id)
                yield leaf, rows[
                    pair_idx[bounds[pair_idx] <= max_cost[rows[pair_idx]] + TIE_MARGIN]
                ]


def _k_smallest_costs(
    query: np.ndarray, cost: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct queries and their ``k`` lowest costs, padded with inf. Input must be grouped by query."""
    is_first = np.diff(query, prepend=-1) != 0
    row = np.cumsum(is_first) - 1
    starts = np.flatnonzero(is_first)
    rank = np.arange(len(query)) - starts[row]
    cost = cost.copy()
    to_sort = np.flatnonzero(np.diff(starts, append=len(query))[row] > k)
    cost[to_sort] = cost[to_sort][np.lexsort((cost[to_sort], row[to_sort]))]
    top_k_costs = np.full((len(starts), k), np.inf)
    in_top_k = rank < k
    top_k_costs[row[in_top_k], rank[in_top_k]] = cost[in_top_k]
    return query[starts], top_k_costs


def _slots(codes: np.ndarray) -> np.ndarray:
    return np.where(codes < 0, -1, codes % INDICATOR_SLOTS)


def _bounding_box(points: Points, power: int) -> Box:
    norms = (points.weights**power).sum(axis=1)
    return Box.spanning(
        points.numbers.min(axis=0),
        points.numbers.max(axis=0),
        points.codes.ravel(),
        norms.min(axis=0),
    )


def _find_best_split(
    coords: np.ndarray, num_numeric_features: int
) -> tuple[int, float] | None:
    """Return the (axis, mean) split with the best balance and separation, or None if the rows cannot be split."""
    means = coords.mean(axis=0)
    is_left = coords <= means
    balance = is_left.mean(axis=0) * (1 - is_left.mean(axis=0))
    if not balance.any():
        return None
    separation = (
        ((coords - means) * is_left).mean(axis=0) / np.maximum(balance, 1e-12)
    ) ** 2
    # All values of a text feature are equidistant, but a single split prunes less as cardinality grows.
    separation[num_numeric_features:] = [
        6 * len(np.unique(codes)) ** -0.2 for codes in coords.T[num_numeric_features:]
    ]
    axis = int(np.argmax(np.where(balance > 0, balance * separation, -1)))
    return axis, float(means[axis])
