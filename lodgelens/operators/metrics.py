"""Classification metrics for any number of runs at once.

Predictions are first aggregated with ``confusion_counts``. Every metric takes those counts and the grouping
columns ``by`` that identify each evaluation. A score of 0/0 is defined as 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens import presets
from lodgelens.functions.listings import quality_tier
from lodgelens.functions.numbers import score_desc, safe_ratio
from lodgelens.operators.joins import join_lookup
from lodgelens.operators.ranking import with_rank
from lodgelens.operators.tally import melt
from lodgelens.sources.workspace import stage


def confusion_counts(
    predictions: DataFrame, by: Sequence[str] = (), key: str | None = None
) -> DataFrame:
    """Count rows (``n``) per ``actual`` and ``predicted`` label pair, ignoring rows where either is null.

    If ``key`` is given, rows are first deduplicated on that key, the grouping columns and the labels.
    """
    group_cols = [*by, "actual", "predicted"]
    if key:
        predictions = predictions.select(key, *group_cols).distinct()
    # Use count_if because predicate pushdown would make a filter run model inference a second time.
    labelled_count = F.expr(
        "count_if(actual IS NOT NULL AND predicted IS NOT NULL) AS n"
    )
    return predictions.groupBy(group_cols).agg(labelled_count).filter("n > 0")


def per_class_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support for each label that occurs in ``actual`` or ``predicted``."""
    label_counts = counts.selectExpr(
        *by,
        """stack(2, actual, n, 0L, IF(actual = predicted, n, 0L), predicted, 0L, n, 0L)
           AS (label, support, claimed, correct)""",
    )
    agg_exprs = [
        F.expr(f"sum({name}) AS {name}") for name in ("support", "claimed", "correct")
    ]
    return (
        label_counts.groupBy(*by, "label")
        .agg(*agg_exprs)
        .selectExpr(
            *by,
            "label",
            "coalesce(try_divide(correct, claimed), 0) AS precision",
            "coalesce(try_divide(correct, support), 0) AS recall",
            "2 * correct / (support + claimed) AS f1",
            "support",
            "correct",
        )
    )


def standard_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy and averaged per-class metrics. Balanced accuracy excludes labels with zero support."""
    metrics = (
        "sum(support) AS n",
        "sum(correct) / sum(support) AS accuracy",
        "avg(IF(support > 0, recall, NULL)) AS balanced_accuracy",
        "avg(precision) AS precision_macro",
        "avg(recall) AS recall_macro",
        "avg(f1) AS f1_macro",
        "sum(f1 * support) / sum(support) AS f1_weighted",
    )
    return per_class_metrics(counts, by).groupBy(*by).agg(*map(F.expr, metrics))


def tier_gap() -> Column:
    """Return the predicted quality tier minus the actual quality tier."""
    return quality_tier(F.col("predicted")) - quality_tier(F.col("actual"))


def business_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute over-promise, undersell and severe misclassification rates, top-tier recall and host confidence."""

    def count_where(condition: str) -> Column:
        return F.expr(f"sum(IF({condition}, n, 0))")

    is_top_tier = f"actual = '{presets.VERY_HIGH}'"
    return (
        counts.withColumn("gap", tier_gap())
        .groupBy(*by)
        .agg(
            count_where("true").alias("n"),
            safe_ratio(count_where("gap > 0"), count_where("true")).alias(
                "over_promise_rate"
            ),
            safe_ratio(count_where("gap < 0"), count_where("true")).alias(
                "undersell_rate"
            ),
            safe_ratio(count_where("abs(gap) >= 2"), count_where("true")).alias(
                "severe_misclassification_rate"
            ),
            safe_ratio(
                count_where(f"{is_top_tier} AND predicted = actual"),
                count_where(is_top_tier),
            ).alias("high_quality_recall"),
        )
        .withColumn("host_confidence_score", F.expr("1 - undersell_rate"))
    )


def confusion_matrix(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build each group's square confusion matrix, including zero-count cells, with its error count and rate."""
    cells = stage(counts.withColumn("_group", F.struct(F.lit(0), *by))).gathered()
    labels = cells.selectExpr(
        "_group", "explode(array(actual, predicted)) AS label"
    ).distinct()
    error_count_sql = "sum(IF(actual != predicted, n, 0))"
    totals = cells.groupBy("_group", *by).agg(
        F.expr(f"{error_count_sql} AS total_errors"),
        F.expr(f"{error_count_sql} / sum(n) AS error_rate"),
    )
    return (
        totals.join(labels.toDF("_group", "actual"), "_group")
        .join(labels.toDF("_group", "predicted"), "_group")
        .join(cells.drop(*by), ["_group", "actual", "predicted"], "left")
        .selectExpr(
            *by,
            "actual",
            "predicted",
            "coalesce(n, 0) AS row_count",
            "total_errors",
            "error_rate",
        )
    )


def class_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a classification report with a ``class`` row per label, plus ``macro`` and ``weighted`` averages."""
    metric_names = ("precision", "recall", "f1")
    scores = stage(per_class_metrics(counts, by)).gathered()
    macro_sql = ", ".join(f"avg({name})" for name in metric_names)
    weighted_sql = ", ".join(
        f"sum({name} * support) / sum(support)" for name in metric_names
    )
    averages = scores.groupBy(*by).agg(
        F.expr(
            f"array(struct('macro', {macro_sql}), struct('weighted', {weighted_sql})) AS means"
        ),
        F.expr("sum(support) AS support"),
    )
    averages = averages.selectExpr(
        *by, f"inline(means) AS (row_kind, {', '.join(metric_names)})", "support"
    )
    class_rows = scores.selectExpr(
        *by, "'class' AS row_kind", "label", *metric_names, "support"
    )
    return class_rows.unionByName(averages, allowMissingColumns=True)


def compute_overfitting_gap(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute train and test scores and their difference. ``counts`` must also be grouped by ``split_name``."""
    train_test_counts = counts.filter("split_name IN ('train', 'test')")
    pivot_exprs = [
        F.expr(f"max(IF(split_name = '{split}', {metric}, NULL)) AS {split}_{metric}")
        for split in ("train", "test")
        for metric in ("n", "accuracy", "f1_macro")
    ]
    return (
        standard_metrics(train_test_counts, [*by, "split_name"])
        .groupBy(*by)
        .agg(*pivot_exprs)
        .selectExpr(
            *by,
            "coalesce(train_n, 0) AS train_rows",
            "coalesce(test_n, 0) AS test_rows",
            "train_accuracy",
            "test_accuracy",
            "train_accuracy - test_accuracy AS accuracy_gap",
            "train_f1_macro",
            "test_f1_macro",
            "train_f1_macro - test_f1_macro AS f1_gap",
        )
    )


def errors_by_segment(
    counts: DataFrame, by: Sequence[str], segment_cols: Sequence[str]
) -> DataFrame:
    """Compute the error rate for each value of the segment columns, and its lift over the overall error rate."""
    error_counts = counts.withColumn("errors", F.expr("IF(actual != predicted, n, 0)"))
    keys = [*by, "segment_kind"]
    per_segment = stage(
        melt(error_counts, segment_cols, by=[*by, "n", "errors"], kind="string")
        .groupBy(*by, F.expr("column_name AS segment_kind"), F.expr("value AS segment"))
        .agg(F.expr("sum(n) AS n"), F.expr("sum(errors) AS errors"))
    )
    overall_rates = (
        per_segment.gathered()
        .groupBy(keys)
        .agg(F.expr("sum(errors) / sum(n) AS overall_rate"))
    )
    return join_lookup(
        per_segment.frame, per_segment.reduced_to(overall_rates), keys
    ).selectExpr(
        *per_segment.frame.columns,
        "errors / n AS error_rate",
        "try_divide(error_rate, overall_rate) AS error_lift",
    )


def leaderboard(runs: DataFrame) -> DataFrame:
    """Add ``run_rank``, ranking each experiment's finished, scored runs by descending ``test_f1_macro``."""
    flagged_runs = runs.withColumn(
        "_competes", F.expr("run_status = 'FINISHED' AND test_f1_macro IS NOT NULL")
    )
    order = [score_desc("test_f1_macro"), "run_id"]
    ranked_runs = with_rank(
        flagged_runs, order, "run_rank", groups=["experiment", "_competes"]
    )
    return ranked_runs.select(
        *runs.columns, F.expr("IF(_competes, run_rank, NULL) AS run_rank")
    )
