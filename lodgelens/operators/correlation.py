"""Exact Pearson, Spearman and Kendall correlations over pairwise-complete rows.

Every function returns one row per pair: ``column_a``, ``column_b``, the row count ``n`` and the coefficient
``r``, which is null where a column is constant on those rows.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens import presets
from lodgelens.functions.columns import numeric_columns, quoted
from lodgelens.functions.concordance import concordance
from lodgelens.functions.numbers import clip
from lodgelens.operators.joins import join_lookup
from lodgelens.operators.ranking import with_running_totals
from lodgelens.session import rows_per_task, small_table_rows, task_count
from lodgelens.sources.tables import literal_table
from lodgelens.sources.workspace import bounded, checkpoint, ship_package, stage

ColumnPair = tuple[str, str]

_RESULT_SCHEMA = {
    "column_a": "string",
    "column_b": "string",
    "n": "bigint",
    "r": "double",
}
_SUM_COLUMNS = ("x0", "y0", "n", "x", "y", "xx", "yy", "xy")
_SCORES_SCHEMA = "pair bigint, score double"
_MIN_STRIPES = 16
_MAX_STRIPES = 2**17
_SAMPLES_PER_STRIPE = 200


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] | None = None, method: str = "pearson"
) -> DataFrame:
    """Compute the upper triangle of the correlation matrix. ``columns`` defaults to all numeric columns."""
    methods = {"pearson": pearson, "spearman": spearman, "kendall": kendall}
    if method not in methods:
        raise ValueError(
            f"unknown correlation method {method!r}; choose from {', '.join(methods)}"
        )
    return methods[method](
        df, list(combinations(numeric_columns(df) if columns is None else columns, 2))
    )


def pearson(df: DataFrame, pairs: Sequence[ColumnPair]) -> DataFrame:
    """Compute Pearson correlations in one scan, shuffling only a few partial sums per pair and task."""
    if not pairs:
        return literal_table(df.sparkSession, [], _RESULT_SCHEMA)
    layout = _Layout.of(pairs)
    return layout.result(
        _correlate(layout.values(df).selectExpr(layout.array("v")), layout.slots)
    )


def spearman(
    df: DataFrame, pairs: Sequence[ColumnPair], complete: bool = False
) -> DataFrame:
    """Compute Spearman rank correlations, assigning tied values their average rank.

    A value's rank depends on which rows are non-null in the other column of the pair, so each distinct value is
    ranked once per paired column. Set ``complete`` for a table without nulls to reuse one ranking for all pairs.
    """
    spark = df.sparkSession
    if not pairs:
        return literal_table(spark, [], _RESULT_SCHEMA)
    layout = _Layout.of(pairs)
    values = layout.values(df)
    paired_axes = layout.axes[:1] if complete else layout.axes
    count_cols = [f"n{j}" for j in paired_axes]
    cumulative = with_running_totals(
        layout.partner_counts(values, paired_axes), ["axis"], ["value"], count_cols
    )
    mid_ranks = ", ".join(f"{n}_before + ({n} + 1) / 2" for n in count_cols)
    max_count = f"array_max(array({', '.join(count_cols)}))"
    ranks = stage(
        cumulative.selectExpr(
            "axis", "value", f"array({mid_ranks}) AS ranks", f"{max_count} AS holders"
        )
    )

    sizes = (
        {} if ranks.is_small else dict(ranks.frame.groupBy("axis").count().collect())
    )
    small_axes = [
        axis
        for axis in layout.axes
        if sizes.get(axis, 0) <= small_table_rows(spark) / len(layout.axes)
    ]
    small_lookup = ranks.reduced_to(ranks.frame.filter(F.col("axis").isin(small_axes)))
    # Join the high-cardinality lookups first, while the shuffled rows are still narrow.
    ranked = values
    for axis in sorted(layout.axes, key=lambda axis: axis in small_axes):
        source = small_lookup if axis in small_axes else ranks
        lookup = source.frame.filter(f"axis = {axis}").selectExpr(
            f"value AS v{axis}", f"ranks AS r{axis}", "holders"
        )
        ranked = join_lookup(
            ranked, replace(source, frame=lookup), [f"v{axis}"], fact_count="holders"
        )
        ranked = ranked.drop(f"v{axis}", "holders")

    width = len(paired_axes)
    all_ranks = ", ".join(
        f"coalesce(r{axis}, array_repeat(double(NULL), {width}))"
        for axis in layout.axes
    )
    slots = (
        layout.slots
        if complete
        else [(i * width + j, j * width + i) for i, j in layout.slots]
    )
    return layout.result(
        _correlate(ranked.selectExpr(f"concat({all_ranks}) AS ranks"), slots)
    )


def kendall(df: DataFrame, pairs: Sequence[ColumnPair]) -> DataFrame:
    """Compute Kendall's tau-b over all row pairs without materialising them.

    Each column is range-partitioned into stripes that fit in a task. Rows in the same stripe are compared in that
    stripe's task. Other row pairs follow the order of their stripes, so they are scored from a contingency table
    of stripe counts. A frequent value gets its own stripe, which contains only ties and is never shuffled.
    """
    spark = df.sparkSession
    if not pairs:
        return literal_table(spark, [], _RESULT_SCHEMA)
    ship_package(spark)
    layout = _Layout.of(pairs)
    row_count = df.count()
    stripes = min(max(task_count(spark, row_count), _MIN_STRIPES), _MAX_STRIPES)
    striped = checkpoint(_with_stripes(layout.values(df), row_count, stripes))

    grid = layout.per_pair(
        striped.selectExpr(f"{layout.array('s')} AS s"), "s[i]", "s[j]"
    )
    grid = grid.groupBy("pair", "x", "y").agg(F.expr("double(count(*)) AS weight"))
    scores = _within_stripes(striped, layout, row_count, stripes).unionByName(
        _score_across_stripes(grid, 2 * stripes)
    )
    scores = scores.groupBy("pair").agg(F.expr("sum(score) AS score"))

    sums = ", ".join(
        f"struct(sum(n{j}) AS n, (pow(sum(n{j}), 2) - sum(double(n{j}) * n{j})) / 2 AS untied)"
        for j in layout.axes
    )
    ties = (
        layout.partner_counts(striped, layout.axes)
        .groupBy("axis")
        .agg(F.expr(f"array({sums}) AS partners"))
    )
    ties = ties.selectExpr(
        "map_from_entries(collect_list(struct(axis, partners))) AS t"
    )
    joined = join_lookup(
        layout.per_pair(ties, "t[i][j]", "t[j][i]"),
        bounded(scores, len(pairs)),
        ["pair"],
    )
    return layout.result(
        joined.selectExpr(
            "pair", "x.n", "try_divide(score, sqrt(x.untied * y.untied)) AS r"
        )
    )


@dataclass(frozen=True)
class _Layout:
    """Maps each column to an index (its axis) and each pair to two axes. Column ``v3`` holds the values of axis 3."""

    columns: list[str]
    slots: list[tuple[int, int]]

    @classmethod
    def of(cls, pairs: Sequence[ColumnPair]) -> "_Layout":
        columns = list(dict.fromkeys(name for pair in pairs for name in pair))
        return cls(columns, [(columns.index(a), columns.index(b)) for a, b in pairs])

    @property
    def axes(self) -> range:
        return range(len(self.columns))

    def array(self, prefix: str) -> str:
        return f"array({', '.join(f'{prefix}{axis}' for axis in self.axes)})"

    def values(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"nanvl(double({quoted(c)}), NULL) AS v{axis}"
                for axis, c in enumerate(self.columns)
            )
        )

    def per_pair(self, rows: DataFrame, x: str, y: str) -> DataFrame:
        """Explode rows by ``pair``, evaluate ``x`` and ``y`` (SQL over its axes ``i`` and ``j``) and drop nulls."""
        slots = ", ".join(
            f"struct({pair}, {i}, {j})" for pair, (i, j) in enumerate(self.slots)
        )
        exploded = rows.selectExpr("*", f"inline(array({slots})) AS (pair, i, j)")
        return exploded.selectExpr("pair", f"{x} AS x", f"{y} AS y").filter(
            "x IS NOT NULL AND y IS NOT NULL"
        )

    def partner_counts(self, rows: DataFrame, paired_axes: range) -> DataFrame:
        """For each ``axis`` and ``value``, count the rows where paired axis ``j`` is also non-null, as ``n<j>``."""
        flags = [f"int(v{j} IS NOT NULL) AS has{j}" for j in paired_axes]
        return (
            rows.selectExpr(*flags, f"posexplode({self.array('v')}) AS (axis, value)")
            .filter("value IS NOT NULL")
            .groupBy("axis", "value")
            .agg(*(F.expr(f"sum(has{j}) AS n{j}") for j in paired_axes))
        )

    def result(self, pair_stats: DataFrame) -> DataFrame:
        pair_rows = [
            (pair, self.columns[i], self.columns[j])
            for pair, (i, j) in enumerate(self.slots)
        ]
        schema = {"pair": "bigint", "column_a": "string", "column_b": "string"}
        pair_names = literal_table(pair_stats.sparkSession, pair_rows, schema)
        joined = join_lookup(pair_names, bounded(pair_stats, len(pair_rows)), ["pair"])
        r = clip(F.expr("nanvl(r, NULL)"), -1.0, 1.0)
        return joined.select(
            "column_a", "column_b", F.expr("coalesce(n, 0) AS n"), r.alias("r")
        )


def _correlate(arrays: DataFrame, slots: Sequence[tuple[int, int]]) -> DataFrame:
    """Compute ``n`` and ``r`` for each ``pair`` of indices into a single column of equal-length arrays.

    Dot products over Arrow batches are far faster than an aggregate per pair, and Spark's ``corr`` fails on a
    constant column. Each task sums offsets from its first point, which limits floating-point cancellation and
    gives a constant column exactly zero variance.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(slots), len(_SUM_COLUMNS)))
        for batch in batches:
            values = (
                batch[0]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(batch), -1)
                .T.copy()
            )
            not_null = ~np.isnan(values)
            for pair_sums, (i, j) in zip(sums, slots, strict=True):
                mask = not_null[i] & not_null[j]
                x, y = values[i][mask], values[j][mask]
                if len(x) and not pair_sums[2]:
                    pair_sums[:2] = x[0], y[0]
                x, y = x - pair_sums[0], y - pair_sums[1]
                pair_sums[2:] += len(x), x.sum(), y.sum(), x @ x, y @ y, x @ y
        non_empty_pairs = np.flatnonzero(sums[:, 2])
        yield pa.record_batch(
            [non_empty_pairs, *sums[non_empty_pairs].T], names=["pair", *_SUM_COLUMNS]
        )

    def co_moment(a: str, b: str) -> str:
        within_tasks = f"sum({a}{b} - {a} * {b} / n)"
        return f"{within_tasks} + sum(n * d{a} * d{b}) - sum(n * d{a}) * sum(n * d{b}) / sum(n)"

    schema = ", ".join(["pair bigint", *(f"{name} double" for name in _SUM_COLUMNS)])
    partial_sums = arrays.mapInArrow(compute_partial_sums, schema)
    task_means = (
        f"{v}0 - min({v}0) OVER (PARTITION BY pair) + {v} / n AS d{v}" for v in "xy"
    )
    r = f"try_divide({co_moment('x', 'y')}, sqrt({co_moment('x', 'x')}) * sqrt({co_moment('y', 'y')})) AS r"
    return (
        partial_sums.selectExpr("*", *task_means)
        .groupBy("pair")
        .agg(F.expr("bigint(sum(n)) AS n"), F.expr(r))
    )


def _with_stripes(values: DataFrame, row_count: int, stripes: int) -> DataFrame:
    """Add each value's stripe index, ``s<axis>``: odd for a value on a boundary, even between boundaries.

    The boundaries affect only load balancing, not the result, so they are estimated from a sample.
    """
    sample = values.sample(
        fraction=min(1.0, _SAMPLES_PER_STRIPE * stripes / (row_count + 1)),
        seed=presets.SEED,
    )
    quantiles = sample.approxQuantile(
        values.columns, [step / stripes for step in range(1, stripes)], 0.25 / stripes
    )
    broadcast_bounds = values.sparkSession.sparkContext.broadcast(
        [np.unique(bounds) for bounds in quantiles]
    )

    def add_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for axis, bounds in enumerate(broadcast_bounds.value):
                axis_values = batch[axis].to_numpy(zero_copy_only=False)
                stripe = np.searchsorted(bounds, axis_values, "left") + np.searchsorted(
                    bounds, axis_values, "right"
                )
                batch = batch.append_column(
                    f"s{axis}", pa.array(stripe, pa.int32(), mask=np.isnan(axis_values))
                )
            yield batch

    stripe_ddl = ", ".join(f"s{axis} int" for axis in range(len(quantiles)))
    return values.mapInArrow(
        add_stripes, f"{values.schema.toNullable().toDDL()}, {stripe_ddl}"
    )


def _within_stripes(
    striped: DataFrame, layout: _Layout, row_count: int, stripes: int
) -> DataFrame:
    """Score concordance within each stripe. Rows sharing a stripe in both columns count only under the first."""
    slots = layout.slots

    def score_stripe(key: tuple[pa.Scalar, ...], stripe: pa.Table) -> pa.Table:
        axis = key[0].as_py() // stripes
        ones = np.ones(len(stripe))
        scores = {
            pair: concordance(
                stripe[f"v{i}" if i == axis else f"s{i}"].to_numpy(),
                stripe[f"v{j}"].to_numpy(),
                ones,
            )
            for pair, (i, j) in enumerate(slots)
            if axis in (i, j)
        }
        return pa.table({"pair": list(scores), "score": list(scores.values())})

    exploded = striped.selectExpr(
        "*", f"posexplode({layout.array('s')}) AS (axis, stripe)"
    ).filter("stripe % 2 = 0")
    exploded = exploded.selectExpr(
        *striped.columns, f"int(axis * {stripes} + stripe DIV 2) AS stripe_no"
    )
    # Each row is shuffled once per column. Assign stripes round-robin, since hash partitioning would cause skew.
    num_partitions = task_count(striped.sparkSession, row_count * len(layout.axes))
    return (
        exploded.repartitionById(num_partitions, "stripe_no")
        .groupBy("stripe_no")
        .applyInArrow(score_stripe, _SCORES_SCHEMA)
    )


def _score_across_stripes(grid: DataFrame, grid_size: int) -> DataFrame:
    """Score concordance from a contingency table, partitioning it recursively if it is too large for one task."""

    def score_cells(cells: pa.Table) -> pa.Table:
        x, y, weight = (cells[name].to_numpy() for name in ("x", "y", "weight"))
        return pa.table(
            {"pair": [cells["pair"][0].as_py()], "score": [concordance(x, y, weight)]}
        )

    def score_bands(cells: DataFrame, band: str) -> DataFrame:
        return (
            cells.withColumn("band", F.expr(band))
            .groupBy("pair", "band")
            .applyInArrow(score_cells, _SCORES_SCHEMA)
        )

    band_width = max(2, rows_per_task(grid.sparkSession) // grid_size)
    if band_width >= grid_size:
        return score_bands(grid, "0")
    grid = checkpoint(grid)
    coarse_x = grid.withColumn("x", F.expr(f"x DIV {band_width}"))
    coarse = coarse_x.groupBy("pair", "x", F.expr(f"y DIV {band_width} AS y"))
    partial_scores = [
        score_bands(grid, f"x DIV {band_width}"),
        score_bands(coarse_x, f"y DIV {band_width}"),
        _score_across_stripes(
            coarse.agg(F.expr("sum(weight) AS weight")),
            math.ceil(grid_size / band_width),
        ),
    ]
    return reduce(DataFrame.unionByName, partial_scores)
