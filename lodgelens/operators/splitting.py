"""Stratified train/test splits and cross-validation folds with exact sizes."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens import presets
from lodgelens.functions.columns import column, existing_columns, quoted
from lodgelens.functions.numbers import seeded_hash
from lodgelens.operators.joins import join_lookup
from lodgelens.operators.ranking import with_row_number, with_running_totals
from lodgelens.operators.tally import melt
from lodgelens.sources.workspace import Staged, bounded, stage

# Hashes are counted in 2**10 buckets per stratum, so only about 0.1% of the rows need to be sorted.
_BUCKET_BITS = 10


@dataclass(frozen=True)
class Split:
    """A train/test split: ``rows`` tagged with ``split_name``, and ``sizes`` with a count ``n`` per stratum and split."""

    rows: DataFrame
    sizes: Staged

    def shares(self) -> DataFrame:
        """Return the row count and percentage within each split for every value of the stratification columns."""
        columns = self.sizes.frame.drop("split_name", "n").columns
        keys = ["split_name", "column_name"]
        values = melt(
            self.sizes.gathered(), columns, by=["split_name", "n"], kind="string"
        )
        counts = stage(
            values.groupBy(*keys, F.expr("value AS value_text")).agg(
                F.expr("sum(n) AS row_count")
            )
        )
        split_totals = (
            counts.gathered().groupBy(keys).agg(F.expr("sum(row_count) AS side_rows"))
        )
        return join_lookup(
            counts.frame, bounded(split_totals, 2 * len(columns)), keys
        ).selectExpr(
            *keys,
            "value_text",
            "row_count",
            "100D * row_count / side_rows AS pct_of_side",
        )


def validate_ratios(train_ratio: float, test_ratio: float) -> None:
    if min(train_ratio, test_ratio) < 0 or abs(train_ratio + test_ratio - 1) > 0.001:
        raise ValueError(
            f"the ratios must not be negative and must sum to 1, not {train_ratio} and {test_ratio}"
        )


def stratified_split(
    df: DataFrame,
    key: str,
    strata: Sequence[str],
    train_ratio: float = 0.8,
    test_ratio: float = 0.2,
    seed: int = presets.SEED,
) -> DataFrame:
    """Add ``split_name`` (``train`` or ``test``). ``key`` must be unique; missing strata columns are skipped."""
    return plan_split(df, key, strata, train_ratio, test_ratio, seed).rows


def plan_split(
    df: DataFrame,
    key: str,
    strata: Sequence[str],
    train_ratio: float = 0.8,
    test_ratio: float = 0.2,
    seed: int = presets.SEED,
) -> Split:
    """Return the ``stratified_split`` rows along with the split sizes, which need no additional scan.

    The test set size is rounded up and allocated across strata by the largest remainder method. Each row gets
    a seeded hash of its key, and the rows with the lowest hashes in each stratum form the test set. Only the
    cutoff hash has to be found, so the table itself is neither sorted nor shuffled.
    """
    validate_ratios(train_ratio, test_ratio)
    hashed_df = df.withColumns(
        {
            "_stratum": F.struct(F.lit(0), *map(column, existing_columns(df, strata))),
            "_draw": F.struct(
                seeded_hash(seed, "split", column(key)).alias("bits"), column(key)
            ),
        }
    )
    hashes = hashed_df.selectExpr(
        "_stratum", "_draw", f"shiftright(_draw.bits, {64 - _BUCKET_BITS}) AS bucket"
    )
    buckets = stage(hashes.groupBy("_stratum", "bucket").agg(F.expr("count(*) AS n")))

    cumulative = with_running_totals(buckets, ["_stratum"], ["bucket"], ["n"])
    quotas = _allocate_test_rows(buckets, test_ratio)
    cutoff_buckets = (
        join_lookup(cumulative, quotas, ["_stratum"], "inner")
        .filter("n_before < quota AND quota <= n_before + n")
        .selectExpr("_stratum", "bucket", "quota - n_before AS wanted")
    )
    candidates = stage(
        join_lookup(
            hashes, buckets.reduced_to(cutoff_buckets), ["_stratum", "bucket"], "inner"
        )
    )
    cutoffs = with_row_number(candidates, ["_stratum"], ["_draw"], "place").filter(
        "place = wanted"
    )

    joined = join_lookup(
        hashed_df,
        candidates.reduced_to(cutoffs.selectExpr("_stratum", "_draw AS _last")),
        ["_stratum"],
    )
    split_df = joined.selectExpr(
        *map(quoted, df.columns), "IF(_draw <= _last, 'test', 'train') AS split_name"
    )
    sizes_sql = "stack(2, 'test', quota, 'train', members - quota) AS (split_name, n)"
    sizes = quotas.frame.selectExpr(
        *(f"_stratum.{quoted(name)}" for name in existing_columns(df, strata)),
        sizes_sql,
    )
    return Split(
        split_df, Staged(sizes.filter("n > 0"), 2 * quotas.rows, quotas.is_small)
    )


def stratified_folds(df: DataFrame, key: str, label: str, num_folds: int) -> DataFrame:
    """Add a zero-based ``fold``, splitting each class in key order into folds whose sizes differ by at most one."""
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {num_folds}")
    ranked = with_row_number(df, [label], [key], "_place", size="_size")
    return ranked.selectExpr(
        *map(quoted, df.columns), f"int({num_folds} * (_place - 1) DIV _size) AS fold"
    )


def _allocate_test_rows(buckets: Staged, test_ratio: float) -> Staged:
    """Compute the number of test rows per stratum. Products use decimals because they can overflow 64 bits."""
    total_rows = buckets.gathered().selectExpr("coalesce(sum(n), 1)").first()[0]
    test_size = math.ceil(total_rows * Fraction(test_ratio).limit_denominator(10**9))
    allocations = buckets.gathered().groupBy("_stratum")
    product = F.expr(f"CAST(sum(n) AS decimal(18, 0)) * {test_size}BD AS product")
    allocations = allocations.agg(F.expr("sum(n) AS members"), product).selectExpr(
        "_stratum",
        "members",
        f"product DIV {total_rows} AS whole",
        f"product % {total_rows} AS remainder",
        "1 AS place",
    )
    order = [F.desc("remainder"), "_stratum"]
    cumulative = with_running_totals(
        buckets.reduced_to(allocations), [], order, ["place", "whole"]
    )
    quota_sql = f"whole + IF(place_before < {test_size} - whole_total, 1, 0) AS quota"
    return buckets.reduced_to(cumulative.selectExpr("_stratum", "members", quota_sql))
