"""Normalisation, imputation, filtering and outlier capping for merged listings.

``fit_cleaning_statistics`` computes fill values and clipping bounds in one scan; ``clean`` applies them row by
row, to the same listings or to any later batch. Rules for missing columns are skipped.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens import presets, schemas
from lodgelens.concurrency import run_concurrently
from lodgelens.functions.columns import column, existing_columns, quoted
from lodgelens.functions.listings import standard_room_type
from lodgelens.functions.numbers import clip
from lodgelens.functions.text import parse_boolean, parse_percent
from lodgelens.operators.joins import join_lookup
from lodgelens.operators.tally import IQR_MULTIPLIER, Tally
from lodgelens.sources import files
from lodgelens.sources.tables import literal_table, read_table, write_table
from lodgelens.sources.workspace import Staged, stage

# Rows with a null in any of these columns are dropped. Rows missing only REQUIRED_COLUMNS still contribute to
# the fill values, but not to the clipping bounds.
CRITICAL_COLUMNS = ("price", "city", "property_type")
REQUIRED_COLUMNS = ("review_scores_rating", "latitude", "longitude")

CAPACITY_COLUMNS = ("accommodates", "bathrooms", "bedrooms", "beds")
RESPONSE_RATE = "host_response_rate"
IQR_CAPPED_COLUMNS = (*CAPACITY_COLUMNS, "number_of_reviews")

# Columns with a smaller interquartile range are not capped, as nearly every value outside it would be clipped.
MIN_IQR = 0.01
UNKNOWN = "Unknown"

_GROUP_MEDIANS_SCHEMA = {
    "room_type": "string",
    **{f"_median_{name}": "double" for name in CAPACITY_COLUMNS},
}


@dataclass(frozen=True)
class CleaningStatistics:
    """The fitted statistics and lookup tables needed to clean each row independently."""

    city_aliases: Staged
    usual_room_type: str
    room_type_medians: Staged
    medians: Mapping[str, float]
    bounds: Mapping[str, Sequence[float]]

    def save(self, directory: str) -> None:
        spark = self.city_aliases.frame.sparkSession
        run_concurrently(
            spark,
            lambda: write_table(
                self.city_aliases.gathered(), files.join(directory, "city_aliases")
            ),
            lambda: write_table(
                self.room_type_medians.gathered(),
                files.join(directory, "room_type_medians"),
            ),
        )
        scalars = {
            "usual_room_type": self.usual_room_type,
            "medians": self.medians,
            "bounds": self.bounds,
        }
        files.write_json(spark, files.join(directory, "statistics.json"), scalars)

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "CleaningStatistics":
        scalars = files.read_json(spark, files.join(directory, "statistics.json"))
        if scalars is None:
            raise FileNotFoundError(f"there are no cleaning statistics at {directory}")
        aliases, medians = run_concurrently(
            spark,
            lambda: stage(
                read_table(
                    spark, files.join(directory, "city_aliases"), schemas.CITY_ALIASES
                )
            ),
            lambda: stage(
                read_table(
                    spark,
                    files.join(directory, "room_type_medians"),
                    _GROUP_MEDIANS_SCHEMA,
                )
            ),
        )
        return cls(city_aliases=aliases, room_type_medians=medians, **scalars)


def replace_aliases(
    df: DataFrame, col_name: str, aliases: DataFrame | Staged
) -> DataFrame:
    """Replace a column's values with their canonical forms by exact match against an alias lookup table."""
    aliases = stage(aliases)
    joined = join_lookup(
        df, aliases.reduced_to(aliases.frame.toDF(col_name, "_proper")), [col_name]
    )
    return joined.withColumn(col_name, F.coalesce("_proper", col_name)).selectExpr(
        *map(quoted, df.columns)
    )


def with_numeric_response_rate(listings: DataFrame) -> DataFrame:
    """Parse the response rate to a number if it is a string column."""
    if dict(listings.dtypes).get(RESPONSE_RATE) != "string":
        return listings
    return listings.withColumn(RESPONSE_RATE, parse_percent(F.col(RESPONSE_RATE)))


def normalise(
    listings: DataFrame,
    city_aliases: DataFrame | Staged,
    default_verified: bool | None = True,
) -> DataFrame:
    """Standardise city and room type, and parse host verification to a boolean and the response rate to a number."""
    dtypes = dict(listings.dtypes)
    listings = with_numeric_response_rate(listings)
    updates = {}
    if "room_type" in dtypes:
        updates["room_type"] = standard_room_type(F.col("room_type"))
    if dtypes.get("host_identity_verified") == "boolean":
        updates["host_identity_verified"] = F.coalesce(
            "host_identity_verified", F.lit(default_verified)
        )
    elif "host_identity_verified" in dtypes:
        updates["host_identity_verified"] = parse_boolean(
            F.col("host_identity_verified"), default_verified
        )
    listings = listings.withColumns(updates)
    return (
        replace_aliases(listings, "city", city_aliases)
        if "city" in dtypes
        else listings
    )


def fit_cleaning_statistics(
    listings: DataFrame, city_aliases: DataFrame | None = None
) -> CleaningStatistics:
    """Compute fill values and clipping bounds for merged listings. Aliases default to ``presets.CITY_SPELLINGS``.

    Each statistic is computed after the preceding imputation steps. To avoid rescanning the rows,
    imputation is applied to their value counts.
    """
    spark = listings.sparkSession
    if city_aliases is None:
        city_aliases = literal_table(
            spark, presets.CITY_SPELLINGS.items(), schemas.CITY_ALIASES
        )
    aliases, tally = run_concurrently(
        spark, lambda: stage(city_aliases), lambda: _count_values(listings)
    )

    room_type_mode = _most_common_room_type(tally)
    counts = tally.counts.filter("column_name != '_row'").fillna(
        {"room_type": room_type_mode}
    )

    capacity = tally.regrouped(
        ["room_type"], counts.filter(F.col("column_name").isin(*CAPACITY_COLUMNS))
    )
    pivoted = [
        F.expr(f"max(IF(column_name = '{name}', median, NULL)) AS _median_{name}")
        for name in CAPACITY_COLUMNS
    ]
    room_type_medians = stage(
        capacity.quantiles(median=0.5).groupBy("room_type").agg(*pivoted)
    )
    counts = join_lookup(counts, room_type_medians, ["room_type"])
    counts = _impute_value_counts(
        counts, {name: F.col(f"_median_{name}") for name in CAPACITY_COLUMNS}
    )

    imputable = tally.regrouped(
        counts=counts.filter(
            F.col("column_name").isin(*CAPACITY_COLUMNS, RESPONSE_RATE)
        )
    )
    medians = dict(imputable.quantiles(median=0.5).collect())
    counts = _impute_value_counts(
        counts, {name: F.lit(median) for name, median in medians.items()}
    )

    retained = tally.regrouped(
        counts=counts.filter(
            F.col("survives") & F.col("column_name").isin(*IQR_CAPPED_COLUMNS)
        )
    )
    bounds = {"price": presets.VALID_RANGES["price"]}
    for name, q1, q3 in retained.quantiles(q1=0.25, q3=0.75).collect():
        if q3 - q1 >= MIN_IQR:
            bounds[name] = (
                q1 - IQR_MULTIPLIER * (q3 - q1),
                q3 + IQR_MULTIPLIER * (q3 - q1),
            )
    return CleaningStatistics(
        aliases, room_type_mode, room_type_medians, medians, bounds
    )


def clean(
    listings: DataFrame,
    statistics: CleaningStatistics,
    default_verified: bool | None = True,
) -> DataFrame:
    """Apply every cleaning rule with the given statistics. Each row is cleaned independently."""
    normalised = normalise(listings, statistics.city_aliases, default_verified)
    imputed = _impute_missing(
        normalised.filter(
            _all_not_null_sql(listings, (*CRITICAL_COLUMNS, *REQUIRED_COLUMNS))
        ),
        statistics,
    )
    capped = {
        name: clip(column(name), *statistics.bounds[name])
        for name in existing_columns(imputed, statistics.bounds)
    }
    return imputed.withColumns(capped)


def audit(listings: DataFrame, statistics: CleaningStatistics) -> DataFrame:
    """Count the rows that ``clean`` drops and the values it imputes and caps, per column."""
    not_null_cols = existing_columns(listings, (*CRITICAL_COLUMNS, *REQUIRED_COLUMNS))
    impute_cols = existing_columns(
        listings, ("room_type", *CAPACITY_COLUMNS, RESPONSE_RATE, "neighbourhood")
    )
    null_flags = {f"_lacked_{name}": F.isnull(name) for name in impute_cols}
    imputed = _impute_missing(
        normalise(listings, statistics.city_aliases).withColumns(null_flags), statistics
    )
    is_retained = _all_not_null_sql(listings, not_null_cols)

    def build_entry(
        action: str, name: str, condition: str, low: str = "NULL", high: str = "NULL"
    ) -> str:
        return f"""struct('{action}' AS action, '{name}' AS column_name, count_if({condition}) AS affected,
                          double({low}) AS lower_bound, double({high}) AS upper_bound)"""

    entries = [
        build_entry(
            "drop",
            name,
            f"{name} IS NULL AND {_all_not_null_sql(listings, not_null_cols[:index])}",
        )
        for index, name in enumerate(not_null_cols)
    ]
    for name in impute_cols:
        row_filter = (
            is_retained
            if name == "neighbourhood"
            else _all_not_null_sql(listings, CRITICAL_COLUMNS)
        )
        entries.append(build_entry("fill", name, f"_lacked_{name} AND {row_filter}"))
    for name in existing_columns(listings, ("price", *IQR_CAPPED_COLUMNS)):
        if name in statistics.bounds:
            low, high = (f"double('{bound}')" for bound in statistics.bounds[name])
            entries.append(
                build_entry(
                    "clip",
                    name,
                    f"({name} < {low} OR {name} > {high}) AND {is_retained}",
                    low,
                    high,
                )
            )
        else:
            entries.append(build_entry("clip", name, "false"))
    return imputed.selectExpr(f"array({', '.join(entries)}) AS entries").selectExpr(
        "inline(entries)"
    )


def _all_not_null_sql(df: DataFrame, columns: Sequence[str]) -> str:
    return " AND ".join(
        ["true", *(f"{name} IS NOT NULL" for name in existing_columns(df, columns))]
    )


def _count_values(listings: DataFrame) -> Tally:
    """Count values by room type and by whether cleaning retains the row. The constant ``_row`` gives row counts."""
    filtered = with_numeric_response_rate(listings).filter(
        _all_not_null_sql(listings, CRITICAL_COLUMNS)
    )
    raw_room_type = (
        F.col("room_type")
        if "room_type" in listings.columns
        else F.lit(None).cast("string")
    )
    flagged = filtered.withColumns(
        {
            "room_type": standard_room_type(raw_room_type),
            "survives": F.expr(_all_not_null_sql(filtered, REQUIRED_COLUMNS)),
            "_row": F.lit(1),
        }
    )
    return Tally.of(
        flagged,
        existing_columns(flagged, ("_row", RESPONSE_RATE, *IQR_CAPPED_COLUMNS)),
        by=["room_type", "survives"],
    )


def _most_common_room_type(tally: Tally) -> str:
    row_counts = tally.counts.filter("column_name = '_row' AND room_type IS NOT NULL")
    mode_row = (
        row_counts.groupBy("room_type")
        .agg(F.expr("sum(n) AS n"))
        .orderBy(F.desc("n"), "room_type")
        .first()
    )
    return mode_row.room_type if mode_row else UNKNOWN


def _impute_value_counts(
    counts: DataFrame, fill_values: Mapping[str, Column]
) -> DataFrame:
    fill_exprs = [
        F.when(F.expr(f"column_name = '{name}'"), fill_value)
        for name, fill_value in fill_values.items()
    ]
    return counts.withColumn("value", F.coalesce("value", *fill_exprs))


def _impute_missing(listings: DataFrame, statistics: CleaningStatistics) -> DataFrame:
    output_cols = listings.columns
    defaults = {"room_type": statistics.usual_room_type, "neighbourhood": UNKNOWN}
    listings = listings.withColumns(
        {
            name: F.coalesce(name, F.lit(defaults[name]))
            for name in existing_columns(listings, defaults)
        }
    )
    if "room_type" in output_cols:
        listings = join_lookup(listings, statistics.room_type_medians, ["room_type"])
    fill_exprs = {
        name: F.coalesce(
            *existing_columns(listings, (name, f"_median_{name}")),
            F.lit(statistics.medians.get(name)),
        )
        for name in existing_columns(listings, (*CAPACITY_COLUMNS, RESPONSE_RATE))
    }
    if RESPONSE_RATE in output_cols and "has_response_rate" not in output_cols:
        fill_exprs["has_response_rate"] = F.expr(f"int({RESPONSE_RATE} IS NOT NULL)")
        output_cols = [*output_cols, "has_response_rate"]
    return listings.withColumns(fill_exprs).selectExpr(*map(quoted, output_cols))
