"""General feature transforms: one-hot encoding, scaling and quantile binning. Missing columns are skipped."""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.columns import column, existing_columns, quoted, text_literal
from lodgelens.functions.numbers import EDGE_TOLERANCE, bucketize
from lodgelens.operators.joins import join_lookup
from lodgelens.operators.ranking import with_row_number
from lodgelens.operators.tally import Tally, melt
from lodgelens.sources.workspace import Staged, stage

# Spark query planning slows down beyond a few thousand columns.
WIDE_TABLE_COLUMNS = 2000

NO_INDICATOR = -1

# The offset and the divisor of each scaling method, as aggregates of ``x``.
_SCALING_METHODS = {
    "standard": ("avg({x})", "stddev_pop({x})"),
    "minmax": ("min({x})", "max({x}) - min({x})"),
}


@dataclass(frozen=True)
class Vocabulary:
    """A one-hot encoding lookup table that maps each ``column_name`` and ``value`` to a ``position``.

    Positions are zero-based and assigned in column order, then by value in code point order.
    """

    columns: Sequence[str]
    table: Staged

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], drop_first: bool = False
    ) -> "Vocabulary":
        """Build a vocabulary from the distinct non-null values, optionally dropping each column's first category."""
        columns = existing_columns(df, columns)
        categories = stage(
            melt(df, columns, kind="string").filter("value IS NOT NULL").distinct()
        )
        if drop_first:
            ranked = with_row_number(categories, ["column_name"], ["value"], "place")
            categories = categories.reduced_to(ranked.filter("place > 1").drop("place"))
        column_index = F.array_position(F.lit(["", *columns]), F.col("column_name"))
        indexed = with_row_number(categories, [], [column_index, "value"], "place")
        return cls(
            columns,
            stage(
                indexed.selectExpr("column_name", "value", "int(place - 1) AS position")
            ),
        )

    @property
    def width(self) -> int:
        return self.table.rows

    @cached_property
    def sizes(self) -> list[int]:
        """The number of indicators per column."""
        counts = dict(self.table.gathered().groupBy("column_name").count().collect())
        return [counts.get(name, 0) for name in self.columns]

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add a ``codes`` array with the vocabulary position of each column's value, or ``NO_INDICATOR`` if not found."""
        values = df.withColumns(
            {
                f"_value{i}": column(name).cast("string")
                for i, name in enumerate(self.columns)
            }
        )
        encoded = values
        for i, name in enumerate(self.columns):
            lookup = self.table.frame.filter(f"column_name = {text_literal(name)}")
            lookup = self.table.reduced_to(
                lookup.selectExpr(f"value AS _value{i}", f"position AS _code{i}")
            )
            encoded = join_lookup(encoded, lookup, [f"_value{i}"], keys_from=values)
        codes_sql = ", ".join(
            f"coalesce(_code{i}, {NO_INDICATOR})" for i in range(len(self.columns))
        )
        return encoded.selectExpr(
            *map(quoted, df.columns), f"CAST(array({codes_sql}) AS array<int>) AS codes"
        )


def hot_positions(codes: Column | str = "codes") -> Column:
    """Return the positions of the non-zero indicators in ascending order."""
    return F.array_remove(codes, NO_INDICATOR)


def with_indicator_lists(
    df: DataFrame, columns: Sequence[str], drop_first: bool = False
) -> DataFrame:
    """Add a sparse one-hot encoding: its ``width`` and the names and positions of each row's non-zero indicators."""
    vocabulary = Vocabulary.of(df, columns, drop_first)
    names_sql = ", ".join(
        f"IF(codes[{index}] = {NO_INDICATOR}, NULL, concat({text_literal(name + '_')}, {quoted(name)}))"
        for index, name in enumerate(vocabulary.columns)
    )
    new_columns = {
        "width": F.lit(vocabulary.width),
        "hot_names": F.expr(
            f"array_compact(CAST(array({names_sql}) AS array<string>))"
        ),
        "hot_positions": hot_positions(),
    }
    return vocabulary.with_codes(df).withColumns(new_columns).drop("codes")


def one_hot_encode(
    df: DataFrame, columns: Sequence[str], drop_first: bool = False
) -> DataFrame:
    """Replace the given columns with one 0/1 column per category, named ``<column>_<value>``.

    Values that differ only in case produce ambiguous column names unless ``spark.sql.caseSensitive`` is enabled.
    """
    vocabulary = Vocabulary.of(df, columns, drop_first)
    if vocabulary.width > WIDE_TABLE_COLUMNS:
        warnings.warn(
            f"{vocabulary.width} columns will be slow to plan; consider with_indicator_lists",
            stacklevel=2,
        )
    indicators = [
        column(name)
        .cast("string")
        .eqNullSafe(value)
        .cast("int")
        .alias(f"{name}_{value}")
        for name, value, _ in sorted(
            vocabulary.table.frame.collect(), key=lambda row: row.position
        )
    ]
    return df.select(
        *(column(name) for name in df.columns if name not in vocabulary.columns),
        *indicators,
    )


def fit_scaling(
    df: DataFrame, columns: Sequence[str], method: str = "standard"
) -> dict[str, list[float]]:
    """Compute the offset and divisor for each column. Constant columns use a divisor of 1 and scale to 0.

    ``standard`` uses the mean and population standard deviation; ``minmax`` uses the minimum and range.
    """
    if method not in _SCALING_METHODS:
        raise ValueError(
            f"unknown scaling method {method!r}; choose from {', '.join(_SCALING_METHODS)}"
        )
    if not (columns := existing_columns(df, columns)):
        return {}
    offset, divisor = _SCALING_METHODS[method]
    template = f"IF(min({{x}}) < max({{x}}), array({offset}, {divisor}), array(coalesce(min({{x}}), 0), 1))"
    params = df.selectExpr(
        *(template.format(x=f"nanvl(double({quoted(name)}), NULL)") for name in columns)
    ).first()
    return dict(zip(columns, params, strict=True))


def scaled_columns(scaling: Mapping[str, Sequence[float]]) -> dict[str, Column]:
    """Build each column's scaling expression from its fitted offset and divisor."""
    return {
        name: F.expr(f"({quoted(name)} - double('{offset}')) / double('{divisor}')")
        for name, (offset, divisor) in scaling.items()
    }


def scale(
    df: DataFrame, columns: Sequence[str], method: str = "standard", suffix: str = ""
) -> DataFrame:
    """Fit and apply scaling, replacing the columns or adding new ones if ``suffix`` is given."""
    scaled = scaled_columns(fit_scaling(df, columns, method))
    return df.withColumns({name + suffix: expr for name, expr in scaled.items()})


def with_tertile(
    df: DataFrame, value_col: str, levels: tuple[float, float] = (0.33, 0.67)
) -> DataFrame:
    """Add ``tertile`` (Low, Medium or High) and its quantile cutoffs, ``low_cut`` and ``high_cut``."""
    quantiles = (
        Tally.of(df, [value_col])
        .quantiles(low_cut=levels[0], high_cut=levels[1])
        .first()
    )
    cuts = {
        name: F.lit(quantiles[name] if quantiles else None).cast("double")
        for name in ("low_cut", "high_cut")
    }
    tertile = bucketize(
        column(value_col),
        [cut - EDGE_TOLERANCE for cut in cuts.values()],
        ("Low", "Medium", "High"),
    )
    return df.withColumns({"tertile": tertile, **cuts})
