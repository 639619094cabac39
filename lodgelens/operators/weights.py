"""Sample weights and oversampling targets for imbalanced classes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.columns import quoted
from lodgelens.operators.features import group_sizes
from lodgelens.operators.joins import join_lookup
from lodgelens.sources.tables import literal_table

# SQL templates for the sample weight, given the class size, total row count and number of classes.
_STRATEGIES = {
    "balanced": "try_divide({rows}, {classes} * class_rows)",
    "sqrt": "sqrt({rows} / class_rows)",
}


def with_sample_weight(
    df: DataFrame,
    label: str,
    strategy: str | Mapping[object, float] = "balanced",
    weight_col: str = "weight",
) -> DataFrame:
    """Add a sample weight column.

    ``balanced`` gives every class the same total weight, ``sqrt`` applies a weaker correction, and a mapping
    specifies the class weights directly.
    """
    if isinstance(strategy, Mapping):
        weights = literal_table(
            df.sparkSession,
            strategy.items(),
            {label: dict(df.dtypes)[label], weight_col: "double"},
        )
    elif strategy in _STRATEGIES:
        class_sizes = group_sizes(df.dropna(subset=[label]), label, "class_rows")
        total_rows = (
            class_sizes.gathered().selectExpr("coalesce(sum(class_rows), 0)").first()[0]
        )
        weight = F.expr(
            _STRATEGIES[strategy].format(rows=total_rows, classes=class_sizes.rows)
        )
        weights = class_sizes.reduced_to(
            class_sizes.frame.select(label, weight.alias(weight_col))
        )
    else:
        raise ValueError(
            f"unknown weighting strategy {strategy!r}; choose from {', '.join(_STRATEGIES)}"
        )
    return join_lookup(df, weights, [label]).selectExpr(
        *map(quoted, [*df.columns, weight_col])
    )


def oversampling_targets(
    df: DataFrame, label: str, ratio_pcts: Sequence[int]
) -> DataFrame:
    """Compute how many rows each class needs to reach each percentage of the majority class size, rounded down."""
    class_sizes = group_sizes(df.dropna(subset=[label]), label, "class_rows")
    majority_size = (
        class_sizes.gathered().selectExpr("coalesce(max(class_rows), 0)").first()[0]
    )
    return class_sizes.frame.withColumn(
        "ratio_pct", F.explode(F.lit(list(ratio_pcts)))
    ).selectExpr(
        label,
        "ratio_pct",
        "class_rows",
        f"greatest(class_rows, {majority_size}L * ratio_pct DIV 100) AS target_rows",
        "target_rows - class_rows AS rows_to_add",
    )
