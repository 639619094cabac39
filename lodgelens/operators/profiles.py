"""Column profiling: value frequencies, missing values and cardinality."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens import presets
from lodgelens.functions.columns import column, quoted, text_literal, unique_column_name
from lodgelens.functions.numbers import seeded_hash
from lodgelens.functions.text import to_grouping_key
from lodgelens.operators.joins import join_lookup
from lodgelens.operators.ranking import top_n_per_group, with_rank
from lodgelens.operators.tally import melt
from lodgelens.sources.tables import conform_to_schema, literal_table
from lodgelens.sources.workspace import Staged, bounded, stage

# 2**14 HyperLogLog registers give a standard error of 0.8%; a KLL sketch of this size has a rank error of 0.04%.
_SKETCH_BITS = 14
_QUANTILE_SKETCH_SIZE = 8192

_SKETCHES_PER_MERGE = 1000


def value_counts(df: DataFrame, columns: Sequence[str]) -> Staged:
    """Return the ``row_count`` per ``column_name`` and ``value_text``, including nulls."""
    values = melt(df, columns, kind="string").withColumnRenamed("value", "value_text")
    return stage(
        values.groupBy("column_name", "value_text").agg(F.expr("count(*) AS row_count"))
    )


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null values with their percentage of non-null rows and of all rows."""
    counts = value_counts(df, columns)
    return _with_column_totals(
        counts.frame.filter("value_text IS NOT NULL"), counts
    ).selectExpr(
        "column_name",
        "value_text",
        "row_count",
        "100D * row_count / (all_rows - null_count) AS pct_of_filled",
        "100D * row_count / all_rows AS pct_of_all",
    )


def top_values(counts: Staged, count: int = 10) -> DataFrame:
    """Return each column's most frequent values and its imbalance, given the output of ``value_counts``."""
    order_by = [F.desc("row_count"), F.asc_nulls_first("value_text")]
    top_df = top_n_per_group(
        counts.gathered(), ["column_name"], order_by, count, "value_rank"
    )
    return _with_column_totals(top_df, counts).selectExpr(
        "column_name",
        "value_rank",
        "value_text",
        "row_count",
        "distinct_values",
        "null_count",
        "100D * largest / all_rows AS dominant_pct",
        """CASE WHEN round(dominant_pct, 3) > 70 THEN 'highly_imbalanced'
                WHEN round(dominant_pct, 3) > 50 THEN 'imbalanced'
                ELSE 'balanced' END AS balance""",
    )


def class_percentages(label: str, stems: Mapping[str, str]) -> list[Column]:
    """Build a ``<stem>_pct`` aggregate for each class, giving its percentage of the labelled rows."""
    return [
        F.expr(
            f"try_divide(100D * count_if({label} = {text_literal(name)}), count({label})) AS {stem}_pct"
        )
        for name, stem in stems.items()
    ]


def crosstab(
    df: DataFrame, features: Sequence[str], label: str, stems: Mapping[str, str]
) -> DataFrame:
    """Return the class distribution per feature value. ``stems`` maps each class to its output column prefix."""
    return (
        melt(df, features, by=[label], kind="string")
        .dropna()
        .groupBy(F.expr("column_name AS feature"), F.expr("value AS value_text"))
        .agg(F.expr("count(*) AS rated_rows"), *class_percentages(label, stems))
    )


def compare_domains(
    tables: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Return every value found in any table, including null, with a ``<name>_rows`` count per table."""
    schema = dict.fromkeys(columns, "string")
    tagged_dfs = [
        conform_to_schema(df, schema).withColumn("_source", F.lit(name))
        for name, df in tables.items()
    ]
    return (
        melt(
            reduce(DataFrame.unionByName, tagged_dfs),
            columns,
            by=["_source"],
            kind="string",
        )
        .groupBy("column_name", F.expr("value AS value_text"))
        .agg(
            *(
                F.expr(f"count_if(_source = {text_literal(name)})").alias(
                    f"{name}_rows"
                )
                for name in tables
            )
        )
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """Return the count and percentage of missing values per column. Strings like ``N/A`` do not count as missing."""
    counts_sql = ", ".join(
        f"struct({text_literal(name)} AS column_name, count_if({is_missing}) AS missing_count)"
        for name, is_missing in _missing_value_predicates(df).items()
    )
    return (
        df.selectExpr(f"array({counts_sql}) AS counts", "count(*) AS all_rows")
        .selectExpr("inline(counts)", "all_rows")
        .selectExpr(
            "column_name",
            "missing_count",
            "coalesce(try_divide(100D * missing_count, all_rows), 0) AS missing_pct",
        )
    )


def missing_summary(df: DataFrame) -> DataFrame:
    """Rank the columns that have missing values by descending missing count."""
    missing_df = bounded(
        missing_counts(df).filter("missing_count > 0"), len(df.columns)
    )
    return with_rank(
        missing_df, [F.desc("missing_count"), "column_name"], "missing_rank"
    )


def sample_missing_patterns(
    df: DataFrame, key: str, size: int = 1000, seed: int = presets.SEED
) -> DataFrame:
    """Return a deterministic uniform sample of rows, each with the sorted names of its null or NaN columns."""
    names_sql = ", ".join(
        f"IF({is_missing}, {text_literal(name)}, NULL)"
        for name, is_missing in sorted(_missing_value_predicates(df).items())
    )
    return (
        df.selectExpr(quoted(key), f"array({names_sql}) AS gaps")
        .orderBy(seeded_hash(seed, "missing pattern", column(key)), column(key))
        .limit(size)
        .selectExpr(quoted(key), "array_compact(gaps) AS missing_columns")
    )


def cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact distinct counts, flagging likely identifiers and near-constant columns."""
    dtypes = dict(df.dtypes)
    slot_types = sorted({dtypes[name] for name in columns})
    keys_df = df.select(
        [
            (to_grouping_key(column(c)) if dtypes[c] == "string" else column(c)).alias(
                c
            )
            for c in columns
        ]
    )
    # Unpivot into one slot column per data type to avoid casting values to strings.
    stack_args = ", ".join(
        ", ".join(
            [
                str(index),
                *(
                    quoted(name) if dtypes[name] == slot_type else "NULL"
                    for slot_type in slot_types
                ),
            ]
        )
        for index, name in enumerate(columns)
    )
    slot_names = [f"slot_{index}" for index in range(len(slot_types))]
    is_not_null = " OR ".join(f"{name} IS NOT NULL" for name in slot_names)
    counts_df = (
        keys_df.selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (column_no, {', '.join(slot_names)})"
        )
        .groupBy("column_no", *slot_names)
        .count()
        .groupBy("column_no")
        .agg(
            F.expr(f"count_if({is_not_null}) AS different"),
            F.expr("sum(count) AS all_rows"),
        )
    )
    names_df = literal_table(
        df.sparkSession,
        enumerate(columns),
        {"column_no": "int", "column_name": "string"},
    )
    return join_lookup(
        names_df, bounded(counts_df, len(columns)), ["column_no"]
    ).selectExpr(
        "column_name",
        "coalesce(different, 0) AS distinct_values",
        "coalesce(all_rows, 0) AS total_rows",
        "coalesce(different / all_rows, 0) AS ratio",
        "ratio > 0.5 AS is_high",
        "distinct_values < 10 AS is_low",
        "ratio >= 0.1D AND ratio <= 0.5 AS is_moderate",
    )


def approx_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate distinct counts in a single scan, shuffling only HyperLogLog sketches."""
    hash_exprs = {
        name: f"nvl2({quoted(name)}, xxhash64({quoted(name)}), NULL)"
        for name in columns
    }
    sketches_df = _build_column_sketches(
        df, hash_exprs, "hll_sketch_agg", "hll_union_agg", _SKETCH_BITS
    )
    estimates_df = sketches_df.selectExpr(
        "column_name", "value_count", "hll_sketch_estimate(sketch) AS estimate"
    )
    names_df = literal_table(df.sparkSession, zip(columns), {"column_name": "string"})
    return join_lookup(
        names_df, bounded(estimates_df, len(columns)), ["column_name"]
    ).selectExpr(
        "column_name",
        "coalesce(value_count, 0) AS filled_rows",
        "least(estimate, filled_rows) AS distinct_estimate",
    )


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate percentiles in a single scan, shuffling only KLL sketches. All-null columns are omitted.

    NaN counts as null. The sketches are randomised, so two runs may differ within their rank error.
    """
    value_exprs = {name: f"nanvl(double({quoted(name)}), NULL)" for name in columns}
    ranks_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    estimates_sql = f"IF(value_count > 0, kll_sketch_get_quantile_double(sketch, array({ranks_sql})), NULL)"
    return (
        _build_column_sketches(
            df,
            value_exprs,
            "kll_sketch_agg_double",
            "kll_merge_agg_double",
            _QUANTILE_SKETCH_SIZE,
        )
        .selectExpr(
            "column_name",
            "value_count",
            f"posexplode({estimates_sql}) AS (level, estimate)",
        )
        .select(
            "column_name",
            F.lit(list(percentiles))[F.col("level")].alias("percent"),
            "value_count",
            "estimate",
        )
    )


def count_duplicates(df: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    """Return one row with ``all_rows`` and a ``duplicates`` count per key, excluding first occurrences.

    Each key must be a subset of the previous key, so that all counts can be rolled up from a single scan.
    """
    dtypes = dict(df.dtypes)
    key_cols = [
        (
            to_grouping_key(column(name)) if dtypes[name] == "string" else column(name)
        ).alias(name)
        for name in keys[0]
    ]
    rollup_df = df.select(*key_cols, F.expr("1L AS _level0"))
    count_cols = ["_level0"]
    for key in keys:
        rollup_df = rollup_df.groupBy(*map(column, key)).agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )
        count_cols.append(f"_level{len(count_cols)}")
        rollup_df = rollup_df.withColumn(count_cols[-1], F.lit(1))
    duplicates_sql = ", ".join(
        f"coalesce(sum(_level0 - {name}), 0)" for name in count_cols[1:]
    )
    return rollup_df.selectExpr(
        "coalesce(sum(_level0), 0) AS all_rows",
        f"array({duplicates_sql}) AS duplicates",
    )


def _build_column_sketches(
    df: DataFrame, values: Mapping[str, str], build: str, merge: str, size: int
) -> DataFrame:
    """Compute ``value_count`` and ``sketch`` per named SQL expression using the ``build`` and ``merge`` aggregates.

    Sketches are merged in two stages so that no single task has to merge one from every input partition.
    """
    sketches_sql = ", ".join(
        f"""struct({text_literal(name)} AS column_name, count({value}) AS value_count,
                   {build}({value}, {size}) AS sketch)"""
        for name, value in values.items()
    )
    merge_group_col = unique_column_name(df, "_team")
    return (
        df.withColumn(
            merge_group_col, F.expr(f"spark_partition_id() DIV {_SKETCHES_PER_MERGE}")
        )
        .groupBy(merge_group_col)
        .agg(F.expr(f"array({sketches_sql}) AS sketches"))
        .selectExpr("inline(sketches)")
        .groupBy("column_name")
        .agg(
            F.expr("sum(value_count) AS value_count"),
            F.expr(f"{merge}(sketch) AS sketch"),
        )
    )


def _with_column_totals(rows: DataFrame, counts: Staged) -> DataFrame:
    totals = counts.gathered().groupBy("column_name")
    totals = totals.agg(
        F.expr("sum(row_count) AS all_rows"),
        F.expr("max(row_count) AS largest"),
        F.expr("count(value_text) AS distinct_values"),
        F.expr("sum(IF(value_text IS NULL, row_count, 0)) AS null_count"),
    )
    return join_lookup(rows, counts.reduced_to(totals), ["column_name"])


def _missing_value_predicates(df: DataFrame) -> dict[str, str]:
    """Map each column to a SQL predicate that matches null or NaN values."""
    return {
        name: (
            f"nanvl({quoted(name)}, NULL) IS NULL"
            if dtype in ("float", "double")
            else f"{quoted(name)} IS NULL"
        )
        for name, dtype in df.dtypes
    }
