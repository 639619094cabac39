"""Skew-aware joins between a large fact table and a lookup table with one row per join key."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, NumericType, StringType, TimestampType

from lodgelens import presets
from lodgelens.functions.columns import column, unique_column_name
from lodgelens.session import rows_per_task
from lodgelens.sources.workspace import Staged, checkpoint, stage

# Maximum number of keys to salt. Less frequent keys are shuffled without salting.
_MAX_SALTED_KEYS = 10_000

# Sizes the skew detection sample: a key with enough rows to fill one task yields about this many sampled rows.
_SKEW_SAMPLE_ROWS = 200

_SCALAR_TYPES = NumericType | StringType | BinaryType | TimestampType


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame | Staged,
    keys: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
    fact_count: str | None = None,
) -> DataFrame:
    """Add the lookup's other columns to the facts, by a ``left`` or an ``inner`` join.

    The lookup is measured first. A small one is broadcast, so the facts do not move; any other takes
    ``join_salted``, which the last two arguments are for.
    """
    lookup = stage(lookup)
    if lookup.is_small:
        return facts.join(F.broadcast(lookup.frame), list(keys), how)
    return join_salted(facts, lookup, keys, how, keys_from, fact_count)


def join_salted(
    facts: DataFrame,
    lookup: DataFrame | Staged,
    keys: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
    fact_count: str | None = None,
) -> DataFrame:
    """Join a lookup that grows with the fact table, shuffling both sides regardless of size.

    Keys with too many fact rows for one task are salted across several tasks. To detect skewed keys without
    computing ``facts`` twice, pass the lookup column holding each key's fact row count as ``fact_count``, or a
    cheaper table with the same keys as ``keys_from``. Streaming input is only salted if one of these is given.
    """
    lookup, keys = stage(lookup), list(keys)
    if fact_count:
        key_counts = lookup.frame.select(*keys, F.col(fact_count).alias("_facts"))
    elif keys_from is not None or not facts.isStreaming:
        key_counts = _estimate_key_counts(
            facts if keys_from is None else keys_from, keys
        )
    else:
        return facts.join(lookup.frame, keys, how)

    tasks_col = unique_column_name(facts, "_tasks")
    salt_col = unique_column_name(facts, "_salt")
    num_tasks = F.ceil(F.col("_facts") / rows_per_task(facts.sparkSession)).cast("int")
    skewed_keys = key_counts.select(*keys, num_tasks.alias(tasks_col)).filter(
        F.col(tasks_col) > 1
    )
    skewed_keys = F.broadcast(
        checkpoint(skewed_keys.orderBy(F.desc(tasks_col)).limit(_MAX_SALTED_KEYS))
    )

    # Null keys never match, but without salting their rows would all land in one partition.
    has_null_key = F.expr(" OR ".join(f"{key} IS NULL" for key in keys))
    row_hash = _row_hash(facts)
    fact_salt = (
        F.when(has_null_key, row_hash)
        .when(F.col(tasks_col).isNull(), 0)
        .otherwise(F.pmod(row_hash, F.col(tasks_col)))
    )
    lookup_salts = F.expr(f"explode(sequence(0, coalesce({tasks_col}, 1) - 1))")
    left = (
        facts.join(skewed_keys, keys, "left")
        .withColumn(salt_col, fact_salt)
        .drop(tasks_col)
    )
    right = (
        lookup.frame.join(skewed_keys, keys, "left")
        .withColumn(salt_col, lookup_salts)
        .drop(tasks_col)
    )
    return left.join(right.hint("merge"), [*keys, salt_col], how).drop(salt_col)


def join_null_safe(
    df: DataFrame, group_lookup: DataFrame | Staged, keys: Sequence[str]
) -> DataFrame:
    """Run an inner ``join_lookup`` that treats null keys as equal, as ``groupBy`` does."""
    group_lookup = stage(group_lookup)
    join_key = F.struct(F.lit(0), *keys)
    lookup = replace(
        group_lookup,
        frame=group_lookup.frame.withColumn("_group", join_key).drop(*keys),
    )
    return join_lookup(
        df.withColumn("_group", join_key), lookup, ["_group"], "inner"
    ).drop("_group")


def _estimate_key_counts(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Estimate the row counts (``_facts``) of frequent keys. They only affect partitioning, so a sample suffices."""
    fraction = min(1.0, _SKEW_SAMPLE_ROWS / rows_per_task(facts.sparkSession))
    sampled_keys = facts.select(keys).sample(fraction=fraction, seed=presets.SEED)
    return sampled_keys.groupBy(keys).agg((F.count("*") / fraction).alias("_facts"))


def _row_hash(facts: DataFrame) -> Column:
    """Hash each row's scalar columns, plus the partition id to separate duplicates from different partitions."""
    scalar_cols = [
        column(field.name)
        for field in facts.schema
        if isinstance(field.dataType, _SCALAR_TYPES)
    ]
    return F.hash(F.spark_partition_id(), *scalar_cols)
