"""Chart data for box plots, histograms, density curves, trends, scatter plots and map layers.

A ``source`` is a DataFrame or a ``Tally`` with the same grouping. Charts can share a tally to avoid rescanning.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.columns import column, quoted, text_literal
from lodgelens.functions.numbers import EDGE_TOLERANCE, clip, correlation
from lodgelens.operators.joins import join_lookup
from lodgelens.operators.ranking import with_row_number
from lodgelens.operators.tally import Tally, melt
from lodgelens.sources.workspace import stage

# Pre-aggregating values into this many bins per bandwidth introduces an error of about 0.01% of the peak density.
_BINS_PER_BANDWIDTH = 32

# Distances, in bandwidths, beyond which the Gaussian kernel is below 1e-10 of its peak and underflows, respectively.
_KERNEL_REACH = 7
_KERNEL_UNDERFLOW = 40


def box_statistics(
    df: DataFrame, measures: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per group and measure."""
    return boxes(Tally.of(df, measures, by))


def boxes(tally: Tally) -> DataFrame:
    """Compute ``box_statistics`` from precomputed value counts."""
    inlier_sql = "IF(too_low OR too_high, NULL, value)"
    return (
        tally.against_fences()
        .groupBy(*tally.by, F.col("column_name").alias("measure"))
        .agg(
            F.expr("sum(n) AS value_count"),
            F.expr(f"least(min({inlier_sql}), min(q1)) AS low_whisker"),
            *(F.expr(f"min({name}) AS {name}") for name in ("q1", "median", "q3")),
            F.expr(f"greatest(max({inlier_sql}), min(q3)) AS high_whisker"),
            F.expr("sum(IF(too_low, n, 0)) AS low_outliers"),
            F.expr("sum(IF(too_high, n, 0)) AS high_outliers"),
        )
    )


def histograms(source: DataFrame | Tally, bins: Mapping[str, int]) -> DataFrame:
    """Compute equal-width histograms, including empty bins. ``bins`` maps each column to its number of bins.

    Bins include their lower edge; the last also includes its upper edge. A constant column gets a range of width 1.
    """
    values = _weighted_values(source, list(bins), [])
    bin_counts = ", ".join(
        f"{text_literal(name)}, {count}" for name, count in bins.items()
    )
    column_ranges = stage(
        values.groupBy("column_name")
        .agg(
            F.expr("sum(n) AS total"),
            F.expr("min(value) - IF(min(value) = max(value), 0.5D, 0) AS low"),
            F.expr("max(value) + IF(min(value) = max(value), 0.5D, 0) AS high"),
        )
        .selectExpr(
            "*",
            f"map({bin_counts})[column_name] AS bins",
            "(high - low) / bins AS width",
        )
    )
    bin_no = F.expr(
        f"int(least(floor((value - low + {EDGE_TOLERANCE}) / width), bins - 1)) + 1 AS bin_no"
    )
    binned = join_lookup(values, column_ranges, ["column_name"], "inner").groupBy(
        "column_name", bin_no
    )
    frequencies = binned.agg(F.expr("sum(n) AS count"))
    return (
        column_ranges.frame.selectExpr("*", "explode(sequence(1, bins)) AS bin_no")
        .join(frequencies, ["column_name", "bin_no"], "left")
        .selectExpr(
            "column_name",
            "bin_no",
            "low + (bin_no - 1) * width AS lower_edge",
            "IF(bin_no = bins, high, low + bin_no * width) AS upper_edge",
            "coalesce(count, 0) AS row_count",
            "try_divide(row_count / total, width) AS density",
        )
    )


def density_curves(
    source: DataFrame | Tally,
    columns: Sequence[str],
    by: Sequence[str] = (),
    points: int = 1000,
    margin_ranges: float = 0.5,
    margin_bandwidths: float = 0.0,
    min_values: int = 2,
) -> DataFrame:
    """Compute Gaussian kernel density estimates with Scott's bandwidth, per group and non-constant column.

    The curve extends past the minimum and maximum by the sum of the two margins. Values are pre-aggregated into
    narrow bins before the shuffle, and each bin contributes only to grid points within the kernel cutoff, so the
    cost after the scan does not grow with the row count.
    """
    keys = [*by, "column_name"]
    values = _weighted_values(source, columns, by)
    if isinstance(source, Tally):
        summary = source.only(*columns).describe().dropna(subset=keys)
    else:
        aggs = (
            "count(*) AS value_count",
            "min(value) AS min_value",
            "max(value) AS max_value",
            "std(value) AS sd",
        )
        summary = values.groupBy(keys).agg(*map(F.expr, aggs))
    grids = stage(
        summary.selectExpr(
            *keys,
            "value_count AS total",
            "min_value AS low",
            "max_value - min_value AS span",
            "sd * pow(value_count, -0.2) AS bandwidth",
        )
        .filter(
            f"total >= {min_values} AND span > 0 AND bandwidth > 0 AND NOT isnan(bandwidth)"
        )
        .withColumn(
            "margin",
            F.expr(f"{margin_ranges}D * span + {margin_bandwidths}D * bandwidth"),
        )
        .selectExpr(
            *keys,
            "total",
            "bandwidth",
            "low - margin AS origin",
            f"(span + 2 * margin) / {points - 1} AS step",
        )
    )
    # Use finer bins when the grid step exceeds the bandwidth, since points then sample the kernel's steep tails.
    resolution = f"{_BINS_PER_BANDWIDTH} * least(greatest(step / bandwidth, 1), {_KERNEL_UNDERFLOW})"
    binned = (
        join_lookup(values, grids, keys, "inner")
        .groupBy(
            *keys,
            "bandwidth",
            "origin",
            "step",
            F.expr(f"floor((value - origin) / bandwidth * {resolution})"),
        )
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(n * (value - origin)) / sum(n) AS centre"),
        )
    )
    first_point = (
        f"int(greatest(floor((centre - {_KERNEL_REACH} * bandwidth) / step), 0))"
    )
    last_point = (
        f"int(least(ceil((centre + {_KERNEL_REACH} * bandwidth) / step), {points - 1}))"
    )
    kernel_sums = (
        binned.selectExpr(
            "*", f"explode(sequence({first_point}, {last_point})) AS point"
        )
        .groupBy(*keys, "point")
        .agg(
            F.expr(
                "sum(n * exp(-0.5D * pow((point * step - centre) / bandwidth, 2))) AS height"
            )
        )
    )
    return (
        grids.frame.selectExpr("*", f"explode(sequence(0, {points - 1})) AS point")
        .join(kernel_sums, [*keys, "point"], "left")
        .selectExpr(
            *keys,
            "point + 1 AS point_no",
            "total AS value_count",
            "origin + point * step AS x",
            "bandwidth",
            f"coalesce(height, 0) / (total * bandwidth * {math.sqrt(math.tau)}D) AS density",
        )
    )


def violins(
    source: DataFrame | Tally, measures: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute violin plot outlines as 100-point density curves extending two bandwidths past the data."""
    return density_curves(
        source, measures, by, points=100, margin_ranges=0.0, margin_bandwidths=2.0
    )


def binned_trend(
    df: DataFrame, bin_col: str, means: Mapping[str, str], bins: int = 10
) -> DataFrame:
    """Compute row counts and means in equal-width bins of ``bin_col``, ignoring rows with a null in any column used.

    ``means`` maps output names to the columns to average. Bins include their upper edge; the first also includes
    its lower edge.
    """
    non_null_df = df.dropna(subset=[quoted(source) for source in means.values()])
    sums = [F.sum(column(source)).alias(name) for name, source in means.items()]
    points = non_null_df.groupBy(column(bin_col).cast("double").alias("_x")).agg(
        F.expr("count(*) AS _n"), *sums
    )
    points = stage(points).gathered().filter("_x IS NOT NULL")
    low, high = points.selectExpr("min(_x)", "max(_x)").first()
    num_output_bins = 0 if low is None else bins
    low, span = (low or 0.0), (high or 0.0) - (low or 0.0)
    bin_no = F.expr(
        f"int(least(greatest(ceil(try_divide((_x - {low}D) * {bins}, {span}D)), 1), {bins})) AS bin_no"
    )
    averages = [
        F.expr(f"sum({name}) / sum(_n) AS {name}") for name in map(quoted, means)
    ]
    bin_stats = points.groupBy(bin_no).agg(F.expr("sum(_n) AS count"), *averages)
    return (
        df.sparkSession.range(1, num_output_bins + 1, numPartitions=1)
        .selectExpr("int(id) AS bin_no")
        .join(bin_stats, "bin_no", "left")
        .selectExpr(
            "bin_no",
            f"{low}D + {span}D * (bin_no - 1) / {bins} AS lower_edge",
            f"{low}D + {span}D * bin_no / {bins} AS upper_edge",
            "coalesce(count, 0) AS listing_count",
            *map(quoted, means),
        )
    )


def scatter_points(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return the distinct (x, y) points with their row count, ``log10_x`` and the overall ``pearson_r``."""
    non_null_df = df.select(column(x), column(y)).dropna()
    r = non_null_df.agg(correlation(column(x), column(y))).first()[0]
    return (
        non_null_df.groupBy(column(x), column(y))
        .agg(F.expr("count(*) AS listing_count"))
        .withColumns(
            {"log10_x": F.log10(column(x)), "pearson_r": F.lit(r).cast("double")}
        )
    )


def with_map_styles(
    points: DataFrame, location: str, measure: str, category: str, names: Sequence[str]
) -> DataFrame:
    """Add three columns for styling map points, computing their statistics in a single scan.

    ``names`` gives the output columns in order: the point count per ``location``; ``measure`` clipped to its 1st and
    99th percentiles, so that outliers do not dominate the colour scale; and the zero-based index of ``category``.
    """
    size_col, colour_col, code_col = names
    tally = Tally.of(points, [measure], by=[location, category])
    bounds = tally.regrouped().quantiles(low=0.01, high=0.99).first()
    sizes = tally.table.reduced_to(
        tally.counts.groupBy(location).agg(F.sum("n").alias(size_col))
    )
    categories = tally.table.reduced_to(
        tally.counts.select(category).dropna().distinct()
    )
    codes = with_row_number(categories, [], [category], code_col).selectExpr(
        category, f"int({code_col} - 1) AS {code_col}"
    )

    styled = join_lookup(points, sizes, [location], fact_count=size_col)
    styled = join_lookup(
        styled, categories.reduced_to(codes), [category], keys_from=points
    )
    styled = styled.withColumn(
        colour_col,
        clip(column(measure), bounds.low, bounds.high) if bounds else column(measure),
    )
    return styled.select(*map(column, points.columns), *names)


def _weighted_values(
    source: DataFrame | Tally, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return each non-null ``value`` per group and ``column_name``, weighted by the row count ``n``."""
    if isinstance(source, Tally):
        return source.only(*columns).counts.dropna()
    return melt(source, columns, by).dropna().withColumn("n", F.lit(1))
