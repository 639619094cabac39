"""Numeric feature selection based on correlation and mutual information."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.functions.columns import column, numeric_columns, require_columns
from lodgelens.functions.numbers import RANKING_DECIMALS, score_desc
from lodgelens.operators.correlation import correlation_matrix, pearson
from lodgelens.operators.joins import join_lookup
from lodgelens.operators.ranking import with_rank, with_running_totals
from lodgelens.operators.tally import melt
from lodgelens.sources.tables import literal_table
from lodgelens.sources.workspace import bounded, checkpoint


def find_correlated_pairs(
    df: DataFrame, features: Sequence[str], threshold: float = 0.7
) -> DataFrame:
    """Return feature pairs whose absolute correlation exceeds the threshold, ranked strongest first."""
    pairs = correlation_matrix(df, features).filter(F.abs("r") > threshold)
    pairs = pairs.selectExpr("column_a AS feature_a", "column_b AS feature_b", "r")
    order = [
        score_desc(F.abs("r")),
        _feature_position(features, "feature_a"),
        _feature_position(features, "feature_b"),
    ]
    return with_rank(bounded(pairs, len(features) ** 2), order, "pair_rank")


def rank_by_correlation(
    df: DataFrame, features: Sequence[str], target: str, threshold: float = 0.1
) -> DataFrame:
    """Rank features by absolute correlation with a numeric target, flagging those above the threshold."""
    scores = pearson(df, [(feature, target) for feature in features]).selectExpr(
        "column_a AS feature", "n", "r"
    )
    order = [score_desc(F.abs("r")), _feature_position(features, "feature")]
    ranking = with_rank(bounded(scores, len(features)), order, "feature_rank")
    return ranking.withColumn(
        "is_strong", F.coalesce(F.abs("r") > threshold, F.lit(False))
    )


def correlation_filter(
    df: DataFrame, features: Sequence[str], threshold: float = 0.95
) -> DataFrame:
    """Return each feature with its most correlated preceding feature and a ``kept`` flag.

    Each feature is compared with all preceding features, including those that are not kept.
    """
    sort_key = F.struct(
        F.round(F.abs("r"), RANKING_DECIMALS), -_feature_position(features, "column_a")
    )
    max_corr = (
        correlation_matrix(df, features)
        .filter("r IS NOT NULL")
        .groupBy(F.expr("column_b AS feature"))
        .agg(
            F.expr("max(abs(r)) AS max_abs_r"),
            F.max_by("column_a", sort_key).alias("closest_earlier"),
        )
    )
    joined = join_lookup(
        _build_feature_table(df.sparkSession, features),
        bounded(max_corr, len(features)),
        ["feature"],
    )
    return joined.withColumn(
        "kept", F.coalesce(F.col("max_abs_r") <= threshold, F.lit(True))
    )


def mutual_information(
    df: DataFrame, features: Sequence[str], label: str, bins: int = 10
) -> DataFrame:
    """Rank features by their mutual information with a class label, in nats.

    Uses rank-based equal-frequency binning with ties in the same bin, so the result is exact, deterministic
    and invariant under any strictly increasing transform of a feature.
    """
    labelled = df.select(*map(column, features), column(label).alias("_label"))
    grouped = (
        melt(labelled, features, by=["_label"])
        .dropna()
        .groupBy("column_name", "value", "_label")
    )
    cumulative = with_running_totals(
        grouped.agg(F.expr("count(*) AS n")),
        ["column_name"],
        ["value", "_label"],
        ["n"],
    )
    rank = "min(n_before) OVER (PARTITION BY column_name, value)"
    scores = (
        cumulative.selectExpr(
            "column_name AS feature",
            "_label",
            "n",
            "n_total",
            f"{bins} * {rank} DIV n_total AS bin",
        )
        .groupBy("feature", "n_total", "bin", "_label")
        .agg(F.expr("double(sum(n)) AS cell"))
        .selectExpr(
            "*",
            "sum(cell) OVER (PARTITION BY feature, bin) AS in_bin",
            "sum(cell) OVER (PARTITION BY feature, _label) AS in_class",
        )
        .groupBy("feature", "n_total")
        .agg(
            F.expr(
                "sum(cell / n_total * ln(cell * n_total / (in_bin * in_class))) AS nats"
            )
        )
    )
    joined = join_lookup(
        _build_feature_table(df.sparkSession, features),
        bounded(scores, len(features)),
        ["feature"],
    )
    joined = joined.selectExpr(
        "feature",
        "coalesce(n_total, 0) AS n",
        "greatest(nats, 0D) AS mutual_information",
    )
    return with_rank(
        bounded(joined, len(features)),
        [score_desc("mutual_information"), "feature"],
        "feature_rank",
    )


def choose_features(
    df: DataFrame,
    target: str,
    candidates: Sequence[str] | None = None,
    max_correlation: float | None = 0.95,
    top: int | None = 15,
) -> DataFrame:
    """Filter candidate features by correlation, then select the ``top`` remaining by mutual information.

    Each candidate gets an ``outcome`` of ``correlated``, ``selected`` or ``uninformative``. Candidates default to
    all numeric columns except the target. Set ``max_correlation`` or ``top`` to ``None`` to disable that limit.
    """
    require_columns(df, [target])
    candidates = (
        numeric_columns(df, without=[target])
        if candidates is None
        else list(candidates)
    )
    redundant = []
    if max_correlation is not None:
        redundant = [
            row.feature
            for row in correlation_filter(df, candidates, max_correlation).collect()
            if not row.kept
        ]
    ranking = mutual_information(
        df, [name for name in candidates if name not in redundant], target
    )
    is_selected = F.col("feature_rank") <= (len(candidates) if top is None else top)
    outcomes = ranking.select(
        "feature",
        F.when(is_selected, "selected").otherwise("uninformative").alias("outcome"),
        "mutual_information",
        "feature_rank",
    )
    dropped = _build_feature_table(df.sparkSession, redundant).select(
        "feature", F.lit("correlated").alias("outcome")
    )
    return checkpoint(outcomes.unionByName(dropped, allowMissingColumns=True))


def project_selected_features(
    df: DataFrame, outcomes: DataFrame, target: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Select the key columns, then the features chosen by ``choose_features`` in rank order, then the target."""
    selected = sorted(
        outcomes.filter("outcome = 'selected'").collect(),
        key=lambda row: row.feature_rank,
    )
    return df.select(*map(column, [*keys, *(row.feature for row in selected), target]))


def _build_feature_table(spark: SparkSession, features: Sequence[str]) -> DataFrame:
    rows = [(name, position) for position, name in enumerate(features, start=1)]
    return literal_table(spark, rows, {"feature": "string", "feature_position": "int"})


def _feature_position(features: Sequence[str], feature_col: str) -> Column:
    return F.array_position(
        F.lit(list(features)).cast("array<string>"), F.col(feature_col)
    )
