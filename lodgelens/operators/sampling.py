"""Deterministic, size-limited sampling for model fitting and calibration."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens import presets
from lodgelens.functions.numbers import seeded_uniform
from lodgelens.operators.ranking import top_n_per_group


def bounded_sample(
    df: DataFrame,
    rows: int,
    key_cols: Sequence[Column | str],
    salt: str,
    total: int | None = None,
) -> DataFrame:
    """Sample up to ``rows`` rows with the lowest seeded key hashes. Smaller tables are returned unchanged.

    Rows very unlikely to be selected are filtered at the scan, so the sort input is barely larger than the sample.
    Pass the table's row count as ``total`` if it is known.
    """
    total = df.count() if total is None else total
    if total <= rows:
        return df
    random_value = seeded_uniform(presets.SEED, salt, *key_cols)
    return (
        df.filter(random_value < _sampling_threshold(rows, total))
        .orderBy(random_value)
        .limit(rows)
    )


def stratified_sample(
    df: DataFrame,
    stratum_col: str,
    totals: Sequence[int],
    rows: Sequence[int],
    key_cols: Sequence[str],
    salt: str,
) -> DataFrame:
    """Sample each stratum as in ``bounded_sample``. Strata are 0-indexed; stratum ``s`` has ``totals[s]`` rows."""
    random_value = seeded_uniform(presets.SEED, salt, *key_cols)
    stratum_index = F.col(stratum_col)
    candidates_df = df.filter(
        random_value
        < F.lit(list(map(_sampling_threshold, rows, totals)))[stratum_index]
    )
    ranked_df = top_n_per_group(
        candidates_df, [stratum_col], [random_value, *key_cols], max(rows), "_place"
    )
    return ranked_df.filter(F.col("_place") <= F.lit(list(rows))[stratum_index]).drop(
        "_place"
    )


def _sampling_threshold(rows: int, total: int) -> float:
    """Return the fraction needed to sample ``rows`` of ``total`` rows, with a margin of eight standard deviations."""
    return (rows + 8 * math.sqrt(rows) + 16) / max(total, 1)
