"""Exact k-nearest-neighbour join that avoids an all-pairs comparison.

A k-d tree built on a bounded sample partitions the candidate pool into cells. Each query first searches its
home cell (the cell that contains it) to get an upper bound on its neighbour distance, then searches only the
other cells within that radius. The radius shrinks as the pool grows, but slowly at this dimensionality: a 10x
larger pool takes two to three times as many distance computations per query. The algorithm follows Patwary
et al., "PANDA" (2016).

Two measures keep skewed cells from overloading a task. Excess duplicate vectors are dropped from the pool,
since they always lose the tie-break, and large cells are split into example shards and query chunks.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from lodgelens import presets
from lodgelens.functions.numbers import RANKING_DECIMALS, seeded_uniform
from lodgelens.functions.vectors import (
    INDICATOR_SLOTS,
    Box,
    Points,
    KDTree,
    find_k_nearest,
)
from lodgelens.operators.joins import join_lookup
from lodgelens.operators.ranking import top_n_per_group
from lodgelens.operators.sampling import bounded_sample
from lodgelens.session import rows_per_task
from lodgelens.sources.tables import literal_table
from lodgelens.sources.workspace import Staged, bounded, checkpoint, ship_package

POWERS = {"euclidean": 2, "manhattan": 1}

# These limit the size of the sample collected to the driver and of the broadcast tree.
_MAX_CELLS = 8192
_SAMPLE_PER_CELL = 48

# Minimum number of examples or queries that justifies a separate task.
_MIN_TASK_ROWS = 1000

# Values of ``reach`` tried during calibration. The last one gives an exact search.
_RADIUS_FACTORS = (0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0)

_VECTOR_COLUMNS = ["scaled", "codes", "code_weights"]
_EXAMPLE_SCHEMA = "example_id bigint, label int, scaled array<double>, codes array<int>, code_weights array<double>"
_NEIGHBOURS_SCHEMA = (
    "found array<struct<neighbour_id: bigint, neighbour_label: int, cost: double>>"
)

# Columns of every row shuffled to a cell. ``home`` is the row's own cell and ``limit`` is an upper bound on cost.
_SHUFFLE_COLUMNS = [
    "example_id",
    "label",
    *_VECTOR_COLUMNS,
    "reach",
    "root",
    "is_query",
    "home",
    "limit",
]
_SHUFFLE_SCHEMA = f"{_EXAMPLE_SCHEMA}, reach double, root int, is_query boolean, home int, limit double"


@dataclass(frozen=True)
class NeighbourSearch:
    """k-NN search over tables with ``example_id``, ``label``, ``scaled``, ``codes`` and ``code_weights`` columns.

    If ``classes`` (the number of labels) is set, each query only searches examples with the same label.
    ``reach`` scales the search radius: a value below 1 prunes regions beyond that fraction of the current k-th
    neighbour's cost, which is faster but approximate. Use ``calibrated`` to tune it for a target recall.
    """

    numeric_features: int
    text_features: int
    metric: str = "euclidean"
    classes: int | None = None
    reach: float = 1.0

    def __post_init__(self) -> None:
        if self.metric not in POWERS:
            raise ValueError(
                f"unknown metric {self.metric!r}; choose from {', '.join(POWERS)}"
            )

    def nearest(
        self, queries: DataFrame, pool: Staged, k: int, skip_self: bool = False
    ) -> DataFrame:
        """Return each query's ``k`` nearest neighbours in the pool, one row per neighbour.

        Rows contain the query's ``example_id`` and ``label``, plus ``neighbour_rank``, ``neighbour_id``,
        ``neighbour_label``, ``distance`` and ``is_equal``. Neighbours are ranked by cost (squared Euclidean or
        Manhattan distance) rounded to nine decimals, with ties broken by lowest id. Set ``skip_self`` if the
        queries are part of the pool.
        """
        candidates = self._found(
            queries.withColumn("reach", F.lit(self.reach)), pool, k, skip_self
        )
        return top_n_per_group(
            candidates, ["example_id"], ["rounded", "neighbour_id"], k, "neighbour_rank"
        ).selectExpr(
            "example_id",
            "label",
            "neighbour_rank",
            "neighbour_id",
            "neighbour_label",
            f"pow(cost, 1 / {self._power}) AS distance",
            "rounded = 0 AS is_equal",
        )

    def calibrated(
        self, pool: Staged, k: int, recall: float = 0.95, sample_size: int = 500
    ) -> "NeighbourSearch":
        """Return a copy with the smallest ``reach`` that achieves the target ``recall`` on the pool's own examples.

        Recall at a given ``reach`` depends on the data and drops as the pool grows. To measure it, up to
        ``sample_size`` hash-sampled examples are queried against the full pool at every radius factor, including
        the exact one, in a single search.
        """
        sample = bounded_sample(
            pool.frame, sample_size, ["example_id"], "reach probes", pool.rows
        )
        candidates = self._found(
            sample.withColumn("reach", F.explode(F.lit(list(_RADIUS_FACTORS)))),
            pool,
            k,
            skip_self=True,
        )
        costs = top_n_per_group(
            candidates, ["example_id", "reach"], ["rounded"], k, "place"
        ).toPandas()
        exact = costs[costs.reach == 1]
        hits = costs[
            costs.rounded
            <= costs.example_id.map(exact.groupby("example_id").rounded.max())
        ]
        return replace(
            self,
            reach=min(
                factor
                for factor in _RADIUS_FACTORS
                if (hits.reach == factor).sum() >= recall * len(exact)
            ),
        )

    def _found(
        self, queries: DataFrame, pool: Staged, k: int, skip_self: bool
    ) -> DataFrame:
        """Return one row per query and candidate with its ``rounded`` cost. ``queries`` needs a ``reach`` column."""
        candidate_lists = self._candidates(queries, pool, k + skip_self)
        candidates = candidate_lists.selectExpr(
            "example_id", "label", "reach", "inline(found)"
        )
        if skip_self:
            candidates = candidates.where("example_id != neighbour_id")
        return candidates.withColumn(
            "rounded", F.expr(f"rint(cost * 1e{RANKING_DECIMALS})")
        )

    @property
    def _power(self) -> int:
        return POWERS[self.metric]

    def _candidates(self, queries: DataFrame, pool: Staged, k: int) -> DataFrame:
        """Return one row per query and searched shard, with that shard's nearest neighbours in ``found``."""
        ship_package(queries.sparkSession)
        tree = self._grow_tree(pool)
        examples = _limit_duplicate_vectors(self._rooted(pool.frame, is_query=False), k)
        assigned_df = self._place(
            examples.unionByName(self._rooted(queries, is_query=True)), tree
        )
        examples = assigned_df.where("NOT is_query")
        queries = assigned_df.where("is_query")

        cell_stats = self._describe_cells(assigned_df).collect()
        tree.cover(
            {
                row.cell: Box.spanning(row.low, row.high, row.slots, row.least_size)
                for row in cell_stats
            }
        )
        example_counts = {row.cell: row.examples for row in cell_stats}
        query_counts = {row.cell: row.queries for row in cell_stats if row.queries}
        home_results = checkpoint(
            self._search_home(
                _group_shards_with_queries(
                    examples, queries, example_counts, query_counts, at_home=True
                ),
                tree,
                k,
            )
        )

        probes = home_results.select(
            *_SHUFFLE_COLUMNS, F.explode("onward").alias("cell")
        )
        query_counts = dict(probes.groupBy("cell").count().collect())
        probe_results = self._search_further(
            _group_shards_with_queries(
                examples, probes, example_counts, query_counts, at_home=False
            ),
            k,
        )
        return home_results.select(probe_results.columns).unionByName(probe_results)

    def _rooted(self, examples: DataFrame, is_query: bool) -> DataFrame:
        """Add ``reach``, ``is_query`` and the tree ``root``: the label for a per-class search, otherwise 0."""
        root = "label" if self.classes else "0"
        reach = "double(reach)" if is_query else "1D"
        extra_cols = f"{reach} AS reach", f"{root} AS root", f"{is_query} AS is_query"
        return examples.selectExpr("example_id", "label", *_VECTOR_COLUMNS, *extra_cols)

    def _points(self, examples: pa.Table) -> Points:
        return Points.of(examples, self.numeric_features, self.text_features)

    def _grow_tree(self, pool: Staged) -> KDTree:
        num_cells = min(
            max(
                _partition_count(pool.frame, pool.rows),
                3 * pool.rows // _rows_per_task(pool.frame),
            ),
            _MAX_CELLS,
        )
        is_sampled = (
            seeded_uniform(presets.SEED, "tree", "example_id") * pool.rows
            < num_cells * _SAMPLE_PER_CELL
        )
        sample = self._rooted(pool.frame, is_query=False).where(is_sampled).toArrow()
        groups = [
            np.flatnonzero(sample["root"].to_numpy() == root)
            for root in range(self.classes or 1)
        ]
        return KDTree(self._points(sample), groups, leaf_rows=3 * _SAMPLE_PER_CELL // 2)

    def _place(self, examples: DataFrame, tree: KDTree) -> DataFrame:
        """Assign each example to its ``cell``, also stored as ``home``, and initialise ``limit`` to infinity."""
        broadcast_tree = examples.sparkSession.sparkContext.broadcast(tree)

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                home_cells = np.empty(len(batch), dtype=np.int32)
                points = self._points(pa.Table.from_batches([batch]))
                for cell, indices in broadcast_tree.value.sort(
                    points, batch["root"].to_numpy()
                ):
                    home_cells[indices] = cell
                yield batch.append_column("home", home_cells).append_column(
                    "limit", np.full(len(batch), np.inf)
                )

        return checkpoint(
            examples.mapInArrow(assign_cells, _SHUFFLE_SCHEMA)
        ).withColumn("cell", F.col("home"))

    def _describe_cells(self, assigned_df: DataFrame) -> DataFrame:
        """Compute the example count, query count and examples' bounding box for each cell that has examples."""

        def aggregate_examples(function: str, exprs: list[str]) -> str:
            return f"array({', '.join(f'{function}(IF(is_query, NULL, {expr}))' for expr in exprs)})"

        def weight_power(index: int) -> str:
            return " * ".join([f"nvl(get(code_weights, {index}), 0)"] * self._power)

        num_text_features = self.text_features
        numeric_exprs = [f"scaled[{index}]" for index in range(self.numeric_features)]
        slot_exprs = [
            f"get(codes, {index}) % {INDICATOR_SLOTS}"
            for index in range(max(2 * num_text_features, 1))
        ]
        norm_exprs = [
            f"{weight_power(feature)} + {weight_power(num_text_features + feature)}"
            for feature in range(num_text_features)
        ]
        agg_exprs = (
            "count_if(NOT is_query) AS examples",
            "count_if(is_query) AS queries",
            f"{aggregate_examples('min', numeric_exprs)} AS low",
            f"{aggregate_examples('max', numeric_exprs)} AS high",
            f"flatten({aggregate_examples('collect_set', slot_exprs)}) AS slots",
            f"{aggregate_examples('min', norm_exprs)} AS least_size",
        )
        return (
            assigned_df.groupBy("cell")
            .agg(*map(F.expr, agg_exprs))
            .where("examples > 0")
        )

    def _search_home(self, task_groups: GroupedData, tree: KDTree, k: int) -> DataFrame:
        """Search each query's home cell.

        Return the queries with their neighbours (``found``), a tightened ``limit`` and the cells within that
        bound that remain to be searched (``onward``).
        """
        broadcast_tree = task_groups.session.sparkContext.broadcast(tree)

        def search_group(group: pa.Table) -> pa.Table:
            queries = self._search(group, k)
            home_cell, root, num_shards = (
                group[name][0].as_py() for name in ("cell", "root", "shards")
            )
            radius = queries["limit"].to_numpy() * queries["reach"].to_numpy()
            query_cell_pairs = [
                np.stack([indices, np.full_like(indices, cell)])
                for cell, indices in broadcast_tree.value.reach(
                    self._points(queries), root, radius, self._power
                )
                if cell != home_cell or num_shards > 1
            ]
            query_indices, cell_ids = np.hstack(
                [np.empty((2, 0), dtype=int), *query_cell_pairs]
            )
            order = np.argsort(query_indices)
            probe_cells = _build_list_array(
                query_indices[order],
                pa.array(cell_ids[order], pa.int32()),
                len(queries),
            )
            return queries.append_column("onward", probe_cells)

        return task_groups.applyInArrow(
            search_group, f"{_SHUFFLE_SCHEMA}, {_NEIGHBOURS_SCHEMA}, onward array<int>"
        )

    def _search_further(self, task_groups: GroupedData, k: int) -> DataFrame:
        def search_group(group: pa.Table) -> pa.Table:
            return self._search(group, k).select(
                ["example_id", "label", "reach", "found"]
            )

        return task_groups.applyInArrow(
            search_group,
            f"example_id bigint, label int, reach double, {_NEIGHBOURS_SCHEMA}",
        )

    def _search(self, group: pa.Table, k: int) -> pa.Table:
        """Run k-NN within one task, returning its queries with neighbours in ``found`` and a tightened ``limit``."""
        queries = group.filter(group["is_query"]).select(_SHUFFLE_COLUMNS)
        examples = group.filter(pc.invert(group["is_query"])).sort_by("example_id")
        cost_limits = queries["limit"].to_numpy().copy()
        query_points = self._points(queries)
        example_points = self._points(examples)
        query_indices, example_indices, costs = find_k_nearest(
            query_points,
            example_points,
            cost_limits,
            k,
            self._power,
            queries["reach"].to_numpy(),
        )
        fields = [
            examples[name].take(example_indices).combine_chunks()
            for name in ("example_id", "label")
        ]
        neighbours = pa.StructArray.from_arrays(
            [*fields, costs], ["neighbour_id", "neighbour_label", "cost"]
        )
        queries = queries.drop_columns("limit").append_column(
            "limit", pa.array(cost_limits)
        )
        return queries.append_column(
            "found", _build_list_array(query_indices, neighbours, len(queries))
        )


def _limit_duplicate_vectors(examples: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` lowest-id examples per root and vector, since further duplicates can never be neighbours."""
    hash_cols = {
        f"hash{seed}": F.xxhash64(F.lit(seed), "root", *_VECTOR_COLUMNS)
        for seed in (1, 2)
    }
    capped_df = top_n_per_group(
        examples.withColumns(hash_cols), list(hash_cols), ["example_id"], k, "copy_no"
    )
    return capped_df.select(examples.columns)


def _group_shards_with_queries(
    examples: DataFrame,
    queries: DataFrame,
    example_counts: Mapping[int, int],
    query_counts: Mapping[int, int],
    at_home: bool,
) -> GroupedData:
    """Create one group per pair of example shard and query chunk in each cell, sized from the per-cell counts.

    With ``at_home``, each query is assigned to one shard of its home cell. Otherwise it is replicated to every
    shard of the target cell, except for the home shard that was already searched.
    """
    total_queries = sum(query_counts.values())
    shard_rows = _rows_per_task(examples)
    chunk_rows = max(1, total_queries // _partition_count(examples, total_queries))
    plan, num_tasks = [], 0
    for cell, query_count in query_counts.items():
        num_shards = math.ceil(example_counts[cell] / shard_rows)
        num_chunks = math.ceil(query_count / chunk_rows)
        plan.append((cell, num_shards, num_chunks, num_tasks))
        num_tasks += num_shards * num_chunks
    plan_schema = dict.fromkeys(("cell", "shards", "chunks", "first_task"), "int")
    plan = bounded(literal_table(examples.sparkSession, plan, plan_schema), len(plan))

    def hash_bucket(count_col: str) -> str:
        return f"int(pmod(xxhash64('{count_col}', example_id), {count_col}))"

    def explode_buckets(count_col: str) -> str:
        return f"explode(sequence(0, {count_col} - 1))"

    def assign_buckets(df: DataFrame, shard_sql: str, chunk_sql: str) -> DataFrame:
        return join_lookup(df, plan, ["cell"], "inner").selectExpr(
            "*", f"{shard_sql} AS shard", f"{chunk_sql} AS chunk"
        )

    if at_home:
        queries = assign_buckets(queries, hash_bucket("shards"), hash_bucket("chunks"))
    else:
        queries = assign_buckets(
            queries, explode_buckets("shards"), hash_bucket("chunks")
        ).where(f"cell != home OR shard != {hash_bucket('shards')}")
    combined_df = assign_buckets(
        examples, hash_bucket("shards"), explode_buckets("chunks")
    ).unionByName(queries)
    combined_df = combined_df.withColumn(
        "task", F.expr("first_task + shard * chunks + chunk")
    )
    return combined_df.repartitionById(max(num_tasks, 1), "task").groupBy("task")


def _rows_per_task(examples: DataFrame) -> int:
    """Return the target number of vectors per task. A vector is about the size of eight narrow rows."""
    return max(1, rows_per_task(examples.sparkSession) // 8)


def _partition_count(examples: DataFrame, num_rows: int) -> int:
    """Choose a partition count so that each partition fits in a task and the available cores are used."""
    cores = examples.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(cores, num_rows // _MIN_TASK_ROWS),
        math.ceil(num_rows / _rows_per_task(examples)),
    )


def _build_list_array(
    row_indices: np.ndarray, values: pa.Array, num_rows: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. The values must already be sorted by ``row_indices``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )
