"""Exact order statistics and moments from a table of value counts.

Spark's exact ``percentile`` keeps every distinct value of a group in one task's memory. ``Tally`` computes
the same statistics from a single scan with map-side aggregation, followed by distributed running totals,
so neither a skewed group nor a high-cardinality column ends up in a single partition.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.columns import quoted
from lodgelens.functions.numbers import EDGE_TOLERANCE
from lodgelens.operators.joins import join_null_safe
from lodgelens.operators.ranking import with_running_totals
from lodgelens.sources.workspace import Staged, stage

IQR_MULTIPLIER = 1.5

# Bin precision, in significant bits, for each refinement pass of the quantile search on a large tally.
_SEARCH_BITS = (12, 24, 36)


def melt(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), kind: str = "double"
) -> DataFrame:
    """Unpivot to long format: the ``by`` columns, ``column_name`` and a ``value`` of type ``kind``."""
    id_cols = [quoted(name) for name in by]
    if not columns:
        return df.limit(0).selectExpr(
            *id_cols, "'' AS column_name", f"CAST(NULL AS {kind}) AS value"
        )
    value_cols = [quoted(name) for name in columns]
    wide_df = df.selectExpr(
        *id_cols, *(f"CAST({name} AS {kind}) AS {name}" for name in value_cols)
    )
    return wide_df.unpivot(id_cols, value_cols, "column_name", "value")


@dataclass(frozen=True)
class Tally:
    """A frequency table with the row count ``n`` per group, ``column_name`` and ``value``, including nulls."""

    table: Staged
    by: tuple[str, ...] = ()
    described: Staged | None = None

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
    ) -> "Tally":
        counts = (
            melt(df, columns, by)
            .groupBy(*by, "column_name", "value")
            .agg(F.expr("count(*) AS n"))
        )
        return cls(stage(counts), tuple(by))

    @property
    def keys(self) -> list[str]:
        return [*self.by, "column_name"]

    @property
    def counts(self) -> DataFrame:
        return self.table.gathered()

    def regrouped(
        self, by: Sequence[str] = (), counts: DataFrame | None = None
    ) -> "Tally":
        """Roll up to coarser groups, optionally from a filtered or modified version of ``counts``."""
        counts = self.counts if counts is None else counts
        aggregated = counts.groupBy(*by, "column_name", "value").agg(
            F.expr("sum(n) AS n")
        )
        return Tally(self.table.reduced_to(aggregated), tuple(by))

    def only(self, *columns: str) -> "Tally":
        """Filter the tally to the given columns."""
        return Tally(
            replace(
                self.table,
                frame=self.table.frame.filter(F.col("column_name").isin(*columns)),
            ),
            self.by,
        )

    def by_each(self, kind: str, group: str) -> "Tally":
        """Aggregate by each grouping column separately, with its name in ``kind`` and its value in ``group``."""
        counts = self.counts.unpivot(
            ["column_name", "value", "n"], list(self.by), kind, group
        )
        return self.regrouped([kind, group], counts)

    def quantiles(self, **levels: float) -> DataFrame:
        """Return one linearly interpolated quantile per named level for each group and column with non-null values."""
        counts = replace(self.table, frame=self.table.frame.filter("value IS NOT NULL"))
        counts = _compact_counts(counts, self.keys, levels.values())
        cumulative = with_running_totals(counts, self.keys, ["value"], ["n"])
        return cumulative.groupBy(self.keys).agg(
            *(_quantile(level).alias(name) for name, level in levels.items())
        )

    def describe(self) -> DataFrame:
        """Return summary statistics and IQR outlier fences for each group and column with non-null values.

        ``sd`` is the sample standard deviation; ``skewness`` and ``kurtosis`` are the bias-corrected G1 and G2.
        """
        if self.described:
            return self.described.gathered()
        quartiles = self.table.reduced_to(self.quantiles(q1=0.25, median=0.5, q3=0.75))
        # Centre on the median to limit floating-point cancellation: it is within one standard deviation of the mean.
        power_sums = [
            f"sum(n{' * (value - median)' * power}) AS s{power}"
            for power in (1, 2, 3, 4)
        ]
        count_exprs = [
            "sum(nvl2(value, n, 0)) AS value_count",
            "sum(nvl2(value, 0, n)) AS null_count",
        ]
        moments = (
            join_null_safe(self.counts, quartiles, self.keys)
            .groupBy(*self.keys, "q1", "median", "q3")
            .agg(
                *map(
                    F.expr,
                    [
                        *count_exprs,
                        "min(value) AS min_value",
                        "max(value) AS max_value",
                        *power_sums,
                    ],
                )
            )
            .selectExpr("*", "double(value_count) AS n", "s1 / value_count AS d")
            .selectExpr(
                "*",
                "s2 - d * s1 AS m2",
                "s3 - d * (3 * s2 - 2 * d * s1) AS m3",
                "s4 - d * (4 * s3 - d * (6 * s2 - 3 * d * s1)) AS m4",
            )
        )
        skewness = "n * sqrt(n - 1) / (n - 2) * try_divide(m3, pow(m2, 1.5))"
        kurtosis = "(n - 1) / ((n - 2) * (n - 3)) * (n * (n + 1) * try_divide(m4, m2 * m2) - 3 * (n - 1))"
        return moments.selectExpr(
            *self.keys,
            "value_count",
            "null_count",
            "median + d AS mean",
            "IF(n < 2, NULL, sqrt(m2 / (n - 1))) AS sd",
            "min_value",
            "q1",
            "median",
            "q3",
            "max_value",
            "q3 - q1 AS iqr",
            f"IF(n < 3, NULL, coalesce({skewness}, 0)) AS skewness",
            f"IF(n < 4, NULL, coalesce({kurtosis}, 0)) AS kurtosis",
            f"q1 - {IQR_MULTIPLIER}D * (q3 - q1) AS lower_fence",
            f"q3 + {IQR_MULTIPLIER}D * (q3 - q1) AS upper_fence",
        )

    def summarised(self) -> "Tally":
        """Return this tally with the result of ``describe`` staged for reuse."""
        return (
            self if self.described else replace(self, described=stage(self.describe()))
        )

    def against_fences(self) -> DataFrame:
        """Join each non-null value to its group's summary and flag outliers as ``too_low`` or ``too_high``."""
        values = self.counts.filter("value IS NOT NULL")
        return join_null_safe(
            values, self.summarised().described, self.keys
        ).selectExpr(
            "*",
            f"value < lower_fence - {EDGE_TOLERANCE} AS too_low",
            f"value > upper_fence + {EDGE_TOLERANCE} AS too_high",
        )


def _quantile(level: float) -> Column:
    """Build an aggregate over running totals that interpolates the value at sorted position ``level * (n - 1)``."""
    position = _quantile_position_sql(level)
    lower = f"min(IF(n_before + n > floor({position}), value, NULL))"
    upper = f"min(IF(n_before + n > ceil({position}), value, NULL))"
    fraction = f"max({position} - floor({position}))"
    return F.expr(
        f"IF({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * {fraction})"
    )


def _quantile_position_sql(level: float) -> str:
    return f"{level}D * (n_total - 1)"


def _compact_counts(
    counts: Staged, keys: Sequence[str], levels: Iterable[float]
) -> Staged:
    """Compact the value counts, preserving the requested quantiles, to avoid sorting a high-cardinality column.

    Values are binned by their leading bits. Each bin containing no quantile position is collapsed to one row.
    """
    contains_quantile = " OR ".join(
        f"n_before <= ceil({pos}) AND floor({pos}) < n_before + n"
        for pos in map(_quantile_position_sql, levels)
    )
    for bits in _SEARCH_BITS:
        if counts.is_small:
            break
        # Veltkamp splitting rounds a double to fewer significant bits while preserving sort order.
        scaled = f"value * {2.0 ** (53 - bits) + 1}D"
        binned = counts.frame.withColumn(
            "bin", F.expr(f"nanvl({scaled} - ({scaled} - value), value)")
        )
        bins = stage(
            binned.groupBy(*keys, "bin").agg(
                F.expr("min(value) AS value"), F.expr("sum(n) AS n")
            )
        )
        if bins.rows > counts.rows / 2:
            break
        cumulative = stage(with_running_totals(bins, keys, ["bin"], ["n"]))
        quantile_bins = cumulative.reduced_to(
            cumulative.frame.filter(contains_quantile).select(*keys, "bin")
        )
        collapsed_bins = cumulative.frame.filter(f"NOT ({contains_quantile})").select(
            *keys, "value", "n"
        )
        counts = stage(
            collapsed_bins.unionByName(
                join_null_safe(binned, quantile_bins, [*keys, "bin"]).drop("bin")
            )
        )
    return counts
