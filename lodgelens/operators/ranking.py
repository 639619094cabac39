"""Running totals, row numbers and top-N rows for groups of any size.

A plain window sorts an entire group in one task. Instead, large tables are range-partitioned by the sort order,
each partition is aggregated independently, and only the subtotals are combined across partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.functions.columns import column, unique_column_name
from lodgelens.operators.joins import join_null_safe
from lodgelens.session import task_count
from lodgelens.sources.workspace import Staged, checkpoint, stage

Order = Sequence[Column | str]


def with_running_totals(
    table: DataFrame | Staged,
    groups: Sequence[str],
    order_by: Order,
    weights: Sequence[str],
) -> DataFrame:
    """Add ``<weight>_before`` (the sum over the group's preceding rows) and ``<weight>_total`` (the group total).

    ``order_by`` must order the rows of each group without ties.
    """
    table = stage(table)
    partitioned_df = _with_range_partition(table, groups, order_by)
    local_totals_df = _window_running_totals(
        partitioned_df, ["_range", *groups], order_by, weights
    )
    if table.is_small:
        return local_totals_df.drop("_range")
    subtotals_df = partitioned_df.groupBy(*groups, "_range").agg(
        *(F.expr(f"sum({w}) AS _{w}") for w in weights)
    )
    offsets_df = _window_running_totals(
        subtotals_df, groups, ["_range"], [f"_{w}" for w in weights]
    )
    total_exprs = [f"{w}_before + _{w}_before AS {w}_before" for w in weights]
    total_exprs += [f"_{w}_total AS {w}_total" for w in weights]
    joined_df = join_null_safe(local_totals_df, offsets_df, [*groups, "_range"])
    return joined_df.select(
        *map(column, table.frame.columns), *map(F.expr, total_exprs)
    )


def with_row_number(
    table: DataFrame | Staged,
    groups: Sequence[str],
    order_by: Order,
    output_col: str,
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per group as ``output_col``. ``size`` optionally names a group row count column."""
    table = stage(table)
    partitioned_df = _with_range_partition(table, groups, order_by)
    if table.is_small:
        offsets_df = _window_running_totals(
            partitioned_df.withColumn("_row", F.lit(1)),
            ["_range", *groups],
            order_by,
            ["_row"],
        )
        row_number_sql = "_row_before + 1"
    else:
        counts = partitioned_df.groupBy(*groups, "_range")
        counts = counts.agg(
            F.expr("count(*) AS _row"), F.expr("min(_sequence) AS _first")
        )
        offsets_df = join_null_safe(
            partitioned_df,
            _window_running_totals(counts, groups, ["_range"], ["_row"]),
            [*groups, "_range"],
        )
        row_number_sql = "_row_before + _sequence - _first + 1"
    new_cols = [
        F.expr(row_number_sql).alias(output_col),
        *([F.col("_row_total").alias(size)] if size else []),
    ]
    return offsets_df.select(*map(column, table.frame.columns), *new_cols)


def with_rank(
    table: DataFrame | Staged,
    order_by: Order,
    output_col: str,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number as an ``int`` column, for ranking report rows."""
    return with_row_number(table, groups, order_by, output_col).withColumn(
        output_col, column(output_col).cast("int")
    )


def top_n_per_group(
    df: DataFrame, groups: Sequence[str], order_by: Order, n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``output_col``."""
    if n < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Below this threshold Spark applies the limit in every task before the shuffle.
        df = df.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(*groups).orderBy(*order_by)),
        )
    else:
        df = with_row_number(df, groups, order_by, output_col)
    return df.filter(column(output_col) <= n).withColumn(
        output_col, column(output_col).cast("int")
    )


def with_row_key(df: DataFrame, output_col: str) -> DataFrame:
    """Prepend a unique surrogate key. The result does not depend on input partitioning or row order.

    Rows are numbered in order of their content hash. Physical position only breaks ties between exact
    duplicates, which are interchangeable. The table is materialised once, and the global sort runs on
    row digests rather than full rows.
    """
    data_cols = [column(name) for name in df.columns]
    row_id_col = unique_column_name(df, "_copy")
    staged = stage(df.withColumn(row_id_col, F.monotonically_increasing_id()))
    digests_df = staged.frame.select(
        F.unhex(F.md5(F.to_json(F.struct(*data_cols)))).alias("_digest"), row_id_col
    )
    keys_df = with_row_number(
        staged.reduced_to(digests_df), [], ["_digest", row_id_col], output_col
    ).drop("_digest")
    return staged.frame.join(keys_df, row_id_col).select(output_col, *data_cols)


def _with_range_partition(
    table: Staged, groups: Sequence[str], order_by: Order
) -> DataFrame:
    """Add the partition ID ``_range``. Small tables use one partition; large ones get a per-partition ``_sequence``."""
    if table.is_small:
        return table.gathered().withColumn("_range", F.spark_partition_id())
    num_partitions = task_count(table.frame.sparkSession, table.rows)
    sorted_df = table.frame.repartitionByRange(
        num_partitions, *groups, *order_by
    ).sortWithinPartitions(*groups, *order_by)
    # Range boundaries are sampled, so checkpoint to give both downstream branches the same partitioning.
    return checkpoint(
        sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_sequence": F.monotonically_increasing_id(),
            }
        )
    )


def _window_running_totals(
    df: DataFrame, groups: Sequence[str], order_by: Order, weights: Sequence[str]
) -> DataFrame:
    """Compute ``with_running_totals`` using a plain window, for groups known to fit in one task."""
    window = Window.partitionBy(*groups).orderBy(*order_by)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for weight in weights:
        total = F.expr(f"sum({weight})")
        totals[f"{weight}_before"] = total.over(cumulative_window) - column(weight)
        totals[f"{weight}_total"] = total.over(full_window)
    return df.withColumns(totals)
