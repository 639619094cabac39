"""Null-aware numeric column expressions that are safe in ANSI mode."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values this close to a computed outlier fence, threshold or bin edge count as equal to it, to absorb rounding error.
EDGE_TOLERANCE = 1e-9

# Scores are rounded to this many decimals so that floating-point summation order cannot affect rankings.
RANKING_DECIMALS = 9


def clip(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to [low, high], preserving nulls. ``greatest`` and ``least`` would replace them with a bound."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or 0 if the total is zero or either input is null."""
    return safe_ratio(part * 100.0, total)


def per_unit(amount: Column, units: Column) -> Column:
    """Return ``amount / units`` if ``units`` is positive, otherwise ``amount``."""
    return F.when(units > 0, amount / units).otherwise(amount)


def bucketize(
    value: Column, thresholds: Sequence[Column | float], labels: Sequence[str]
) -> Column:
    """Return a value's bucket label. Lower bounds are inclusive, and there must be one more label than thresholds."""
    bucket = F.when(value.isNull(), F.lit(None).cast("string"))
    for threshold, label in zip(thresholds, labels[:-1], strict=True):
        bucket = bucket.when(value < threshold, label)
    return bucket.otherwise(labels[-1])


def score_desc(score: Column | str) -> Column:
    """Return a descending, nulls-last sort expression, rounding the score to ignore floating-point noise."""
    return F.round(score, RANKING_DECIMALS).desc_nulls_last()


def seeded_hash(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a deterministic 64-bit hash of the seed, salt and key columns.

    Unlike ``rand``, this does not depend on partitioning, so reruns and task retries produce the same values.
    Different salts produce independent values.
    """
    return F.xxhash64(F.lit(seed), F.lit(salt), *key_cols)


def seeded_uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a deterministic uniform sample from [0, 1)."""
    return F.shiftrightunsigned(seeded_hash(seed, salt, *key_cols), 11) / float(2**53)


def correlation(x: Column, y: Column) -> Column:
    """Aggregate Pearson's r, returning null for a constant column instead of failing. Inputs must be non-null."""
    # Merging partial aggregates can give a constant column a tiny non-zero variance, so compare min and max instead.
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(has_variance, clip(F.nanvl(r, F.lit(None)), -1.0, 1.0))


def correlation_p_value(r: Column, n: Column) -> Column:
    """Return the two-sided p-value of a correlation over ``n`` rows, using Student's t-distribution.

    The tail probability comes from the regularised incomplete beta function in Commons Math, which ships with
    Spark. The call uses reflection, so apply it to aggregated rows only.
    """
    beta_cdf = F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        r * r,
        F.lit(0.5),
        (n - 2) / 2.0,
    )
    return F.when(r.isNotNull() & (n > 2), 1.0 - beta_cdf.cast("double"))
