"""Summary statistics for price and rating, overall and by group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens import presets
from lodgelens.functions.listings import rating_class
from lodgelens.operators.joins import join_lookup
from lodgelens.operators.ranking import with_rank
from lodgelens.operators.tally import Tally

_SUMMARY_COLUMNS = (
    "value_count",
    "mean",
    "sd",
    "min_value",
    "q1",
    "median",
    "q3",
    "max_value",
)


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact quartiles, optionally by group."""
    return (
        Tally.of(df, columns, by)
        .describe()
        .select(*by, "column_name", *_SUMMARY_COLUMNS)
    )


def headline(tally: Tally) -> DataFrame:
    """Return a one-row summary: listing count, average rating, price and capacity, and counts per rating class.

    The tally must be ungrouped and include the rating, ``price`` and ``accommodates``.
    """
    median_row = tally.only(presets.RATING).quantiles(median=0.5).first()

    def count_sql(condition: str) -> str:
        return f"coalesce(sum(n) FILTER (WHERE column_name = '{presets.RATING}' AND {condition}), 0)"

    def mean_sql(measure: str) -> str:
        filter_clause = (
            f"FILTER (WHERE column_name = '{measure}' AND value IS NOT NULL)"
        )
        return f"sum(n * value) {filter_clause} / sum(n) {filter_clause}"

    high_rated_count = count_sql(f"value >= {presets.RATING_THRESHOLDS[1]}D")
    return tally.counts.withColumn("class", rating_class(F.col("value"))).agg(
        F.expr(f"{count_sql('true')} AS listing_count"),
        F.expr(f"{mean_sql(presets.RATING)} AS mean_rating"),
        F.lit(median_row.median if median_row else None)
        .cast("double")
        .alias("median_rating"),
        F.expr(f"{mean_sql('price')} AS mean_price"),
        F.expr(f"{mean_sql('accommodates')} AS mean_capacity"),
        F.expr(
            f"try_divide(100D * {high_rated_count}, {count_sql('true')}) AS high_rated_pct"
        ),
        *(
            F.expr(count_sql(f"class = '{name}'")).alias(f"{prefix}_count")
            for name, prefix in presets.CLASS_STEMS.items()
        ),
    )


def summarise_prices_by(
    listings: DataFrame, key: str, rank_by: str = "median_price"
) -> DataFrame:
    """Summarise the price distribution per group, with ``price_rank`` 1 for the highest ``rank_by`` value."""
    summary = describe(listings.dropna(subset=[key]), ["price"], by=[key]).drop(
        "column_name"
    )
    renamed = summary.toDF(
        key,
        "listing_count",
        "mean_price",
        "price_sd",
        "min_price",
        "q1",
        "median_price",
        "q3",
        "max_price",
    )
    return with_rank(renamed, [F.round(rank_by, 6).desc(), key], "price_rank")


def summarise_price_and_rating_by(cleaned: DataFrame, key: str) -> DataFrame:
    """Summarise price, rating and the rating class distribution per group in one scan, ranked by mean price."""
    tally = Tally.of(cleaned, ["price", presets.RATING], by=[key])
    aggs = [
        F.expr(
            f"max(IF(column_name = '{measure}', {statistic}, NULL)) AS {alias_template.format(label)}"
        )
        for measure, label in (("price", "price"), (presets.RATING, "rating"))
        for statistic, alias_template in (
            ("mean", "mean_{}"),
            ("median", "median_{}"),
            ("sd", "{}_sd"),
        )
    ]
    summary = (
        tally.describe()
        .groupBy(key)
        .agg(F.expr("max(value_count + null_count) AS listing_count"), *aggs)
    )

    labelled = tally.counts.filter(f"column_name = '{presets.RATING}'").withColumn(
        "class", rating_class(F.col("value"))
    )
    percentages = [
        F.expr(f"100D * sum(IF(class = '{name}', n, 0)) / sum(n) AS {prefix}_pct")
        for name, prefix in presets.CLASS_STEMS.items()
    ]
    class_distribution = tally.table.reduced_to(
        labelled.filter("class IS NOT NULL").groupBy(key).agg(*percentages)
    )
    return with_rank(
        join_lookup(summary, class_distribution, [key]),
        [F.desc("mean_price"), key],
        "price_rank",
    )
