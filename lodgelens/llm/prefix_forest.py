"""Approximate maximum inner product search (MIPS) with an LSH forest (Bawa, Condie and Ganesan 2005).

Each tree is a sorted array of 64-bit random-hyperplane signatures. A query descends each tree to its longest
matching prefix. The prefix is then shortened in all trees together, one bit at a time, until there are enough
candidates, which are scored exactly. An extra coordinate gives all vectors the same norm, so a larger inner
product corresponds to a smaller angle (Neyshabur and Srebro 2015).

Vectors are hash-partitioned into shards by id, so duplicates spread evenly. Each shard has its own forest and is
queried in blocks. The number of candidates needed depends on the data, so it is calibrated against brute force.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from lodgelens import presets
from lodgelens.llm.tasks import flatten_list_column, prepare_session, ranges
from lodgelens.operators.ranking import top_n_per_group
from lodgelens.operators.sampling import bounded_sample
from lodgelens.sources.workspace import checkpoint

_BITS = 64
_QUERIES_PER_DESCENT = 256

# Bitmasks of the low-order bits that follow a prefix, indexed by prefix length.
_FREE_BITS = np.array(
    [2 ** (_BITS - length) - 1 for length in range(_BITS + 1)], np.uint64
)


class PrefixForest:
    """LSH forest over one shard. ``strings`` holds each tree's sorted signatures, and ``rows`` their row indices."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int) -> None:
        shape = (trees, vectors.shape[1] + 1, _BITS)
        self.planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        scaled = vectors / np.abs(vectors).max()
        squared_norms = np.einsum("ij,ij->i", scaled, scaled)
        signatures = self._hashed(
            np.column_stack([scaled, np.sqrt(squared_norms.max() - squared_norms)])
        )
        self.rows = np.argsort(signatures, axis=1).astype(np.int32)
        self.strings = np.take_along_axis(signatures, self.rows, axis=1)

    def ascents(
        self, queries: np.ndarray, min_candidates: int = 1
    ) -> Iterator[Iterator[np.ndarray]]:
        """For each query, yield an iterator of masks of the rows matching successively shorter prefixes in any tree.

        Prefix lengths that cannot match ``min_candidates`` rows are skipped. The last mask selects all rows.
        """
        for start in range(0, len(queries), _QUERIES_PER_DESCENT):
            batch = queries[start : start + _QUERIES_PER_DESCENT]
            signatures = self._hashed(
                np.pad(
                    batch / np.abs(batch).max(axis=1, keepdims=True), ((0, 0), (0, 1))
                )
            )
            pairs = list(zip(self.strings, signatures[:, :, None], strict=True))
            lows = np.stack(
                [
                    np.searchsorted(tree, query_sigs & ~_FREE_BITS)
                    for tree, query_sigs in pairs
                ],
                axis=2,
            )
            highs = np.stack(
                [
                    np.searchsorted(tree, query_sigs | _FREE_BITS, "right")
                    for tree, query_sigs in pairs
                ],
                axis=2,
            )
            yield from (
                self._ascend(low, high - low, min_candidates)
                for low, high in zip(lows, highs, strict=True)
            )

    def _ascend(
        self, lows: np.ndarray, sizes: np.ndarray, min_candidates: int
    ) -> Iterator[np.ndarray]:
        trees, n_rows = self.rows.shape
        mask = np.zeros(n_rows, bool)
        for length in np.flatnonzero(sizes.sum(axis=1) >= min_candidates)[:0:-1]:
            mask[
                self.rows.ravel()[
                    ranges(lows[length] + np.arange(trees) * n_rows, sizes[length])
                ]
            ] = True
            yield mask
        yield np.ones(n_rows, bool)

    def _hashed(self, vectors: np.ndarray) -> np.ndarray:
        vectors = vectors.astype(np.float32)
        signatures = [
            np.packbits(vectors @ planes > 0, axis=1).view(">u8")[:, 0]
            for planes in self.planes
        ]
        return np.array(signatures, np.uint64)


def nearest_by_inner_product(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    recall: float = 0.95,
    trees: int = 64,
    calibration_size: int = 200,
    shard_values: int = 2**21,
) -> DataFrame:
    """Find each query row's approximate top ``k`` neighbors by inner product, excluding the row itself.

    Reads ``vec_id`` and ``embedding``. Returns ``query_id``, a one-based ``rank``, ``vec_id`` and the exact ``score``
    in double precision; ties go to the smaller id, and with fewer than ``k`` other rows all are returned. The scan
    fraction is calibrated to reach ``recall`` on a hash-based sample of at most ``calibration_size`` queries,
    measured against brute force over all rows. A shard holds about ``shard_values`` scalar values.

    A row is excluded if its id is null, or its vector is null or zero, has a null or non-finite component, or does
    not have the most common dimension. Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    corpus = checkpoint(
        valid_vectors.groupBy(F.col("vec_id").cast("long").alias("id")).agg(
            F.max("embedding").alias("vector"),
            F.coalesce(F.bool_or(is_query), F.lit(False)).alias("asks"),
        )
    )
    dim_counts = corpus.groupBy(F.size("vector").alias("length")).agg(
        F.count("*").alias("n"), F.count_if("asks")
    )
    dim, n_rows, n_queries = dim_counts.orderBy(F.desc("n"), "length").first() or (
        1,
        0,
        0,
    )
    corpus = corpus.filter(F.size("vector") == dim)
    queries = corpus.filter("asks")
    rows_per_shard = max(1, shard_values // max(dim, trees))
    n_shards = max(1, math.ceil(n_rows / rows_per_shard))

    def find_neighbors(
        query_df: DataFrame, query_count: int, kernel: Callable
    ) -> DataFrame:
        n_blocks = max(
            math.ceil(query_count / rows_per_shard),
            corpus.sparkSession.sparkContext.defaultParallelism // n_shards,
            1,
        )
        candidates = _map_shards(corpus, n_shards, query_df, n_blocks, kernel)
        return top_n_per_group(
            candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )

    calibration_queries = bounded_sample(
        queries, calibration_size, ["id"], "recall probes", n_queries
    )
    ground_truth = find_neighbors(
        calibration_queries,
        calibration_size,
        lambda shard, block: _search(shard, block, k, trees, None),
    )
    required_fractions = [row.reach for row in ground_truth.select("reach").collect()]
    scan_fraction = (
        float(np.quantile(required_fractions, recall, method="higher"))
        if required_fractions
        else 1.0
    )
    neighbors = find_neighbors(
        queries,
        n_queries,
        lambda shard, block: _search(shard, block, k, trees, scan_fraction),
    )
    return neighbors.select("query_id", "rank", "vec_id", "score")


def _map_shards(
    corpus: DataFrame,
    n_shards: int,
    queries: DataFrame,
    n_blocks: int,
    kernel: Callable,
) -> DataFrame:
    """Apply ``kernel`` to every (shard, query block) pair."""
    prepare_session(corpus.sparkSession)

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ) -> GroupedData:
        # Both sides derive from one DataFrame, so re-alias the columns to avoid ambiguous references in the cogroup.
        partitioned = df.selectExpr(
            "id AS id",
            "vector AS vector",
            f"int(pmod(xxhash64(id), {n_partitions})) AS {partition_col}",
        )
        return partitioned.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        ).groupBy("shard", "block")

    cogrouped = partition_and_replicate(
        corpus, "shard", n_shards, "block", n_blocks
    ).cogroup(partition_and_replicate(queries, "block", n_blocks, "shard", n_shards))
    return cogrouped.applyInArrow(
        kernel, "query_id long, vec_id long, score double, reach double"
    )


def _search(
    shard: pa.Table, block: pa.Table, k: int, trees: int, scan_fraction: float | None
) -> pa.Table:
    """Return each query's top ``k`` rows in a shard, expanding the candidates until they exceed ``scan_fraction`` of it.

    If ``scan_fraction`` is None, all rows are scored and ``reach`` reports the fraction needed to find each result.
    """
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0))]
    if len(shard) and len(block):
        (ids, vectors), (query_ids, queries) = _matrix(shard), _matrix(block)
        min_candidates = (
            1
            if scan_fraction is None
            else max(k, math.ceil(scan_fraction * len(ids))) + 1
        )
        masks_per_query = PrefixForest(vectors, trees, presets.SEED).ascents(
            queries, min_candidates
        )
        for query_id, query, masks in zip(
            query_ids, queries, masks_per_query, strict=True
        ):
            candidates = ids != query_id
            if scan_fraction is not None:
                candidates &= next(
                    mask
                    for mask in masks
                    if np.count_nonzero(mask) >= min(min_candidates, len(ids))
                )
            top_indices, scores = _top_k_by_inner_product(
                vectors, np.flatnonzero(candidates), query, k
            )
            fractions = (
                _required_scan_fraction(masks, top_indices)
                if scan_fraction is None
                else np.full(len(top_indices), scan_fraction)
            )
            results.append(
                (
                    np.full(len(top_indices), query_id),
                    ids[top_indices],
                    scores,
                    fractions,
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))),
        names=["query_id", "vec_id", "score", "reach"],
    )


def _top_k_by_inner_product(
    vectors: np.ndarray, row_indices: np.ndarray, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    # Unlike a matrix product, einsum sums every row in the same order, so identical vectors tie exactly.
    scores = np.nan_to_num(
        np.einsum("ij,j->i", vectors[row_indices], query),
        nan=-np.inf,
        posinf=np.inf,
        neginf=-np.inf,
    )
    threshold = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    candidates = np.flatnonzero(scores >= threshold)
    top_indices = candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
    return row_indices[top_indices], scores[top_indices]


def _required_scan_fraction(
    masks: Iterator[np.ndarray], row_indices: np.ndarray
) -> np.ndarray:
    """Return the fraction of the shard scanned before each given row becomes a candidate."""
    fractions = np.zeros(len(row_indices))
    for mask in masks:
        if mask[row_indices].all():
            break
        fractions[~mask[row_indices]] = mask.mean()
    return fractions


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and the corresponding matrix of vectors."""
    table = table.sort_by("id")
    return table["id"].to_numpy(), flatten_list_column(
        table["vector"].combine_chunks()
    )[0].astype(float).reshape(len(table), -1)
