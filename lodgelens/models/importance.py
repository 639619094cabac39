"""Permutation importance (Breiman 2001): the drop in a model's score when a single feature is permuted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens import presets
from lodgelens.functions.columns import column
from lodgelens.functions.numbers import score_desc, seeded_hash
from lodgelens.models.encoding import LABEL
from lodgelens.models.trained import TrainedModel
from lodgelens.operators import metrics
from lodgelens.operators.ranking import with_row_number, with_rank
from lodgelens.session import task_count
from lodgelens.sources.tables import literal_table
from lodgelens.sources.workspace import bounded, stage

# Approximate cost of scoring one example, relative to processing one narrow row.
_SCORING_COST = 8


def permutation_importance(
    model: TrainedModel, examples: DataFrame, seed: int = presets.SEED
) -> DataFrame:
    """Compute macro F1 on labelled examples before and after permuting each feature individually.

    ``importance`` is the drop in F1, and ``feature_rank`` 1 has the largest drop. All features are scored in one pass.
    """
    features = [*model.encoding.vocabulary.columns, *model.encoding.scaling]
    examples = stage(examples.select("example_id", LABEL, *map(column, features)))
    base_df, donor_df = (
        with_row_number(
            examples,
            [],
            [seeded_hash(seed, salt, "example_id"), "example_id"],
            "_place",
        )
        for salt in ("taking a value", "giving a value")
    )
    paired_df = base_df.join(
        donor_df.select("_place", F.struct(*map(column, features)).alias("_given")),
        "_place",
    )
    predictions = model.predict(
        _build_permuted_variants(paired_df, examples.rows, features)
    ).withColumnRenamed(LABEL, "actual")
    scores = metrics.standard_metrics(
        metrics.confusion_counts(predictions, ["_variant"]), ["_variant"]
    )
    f1 = dict.fromkeys(range(len(features) + 1), 0.0) | dict(
        scores.select("_variant", "f1_macro").collect()
    )

    rows = [
        (name, examples.rows, f1[0], f1[i], f1[0] - f1[i])
        for i, name in enumerate(features, start=1)
    ]
    f1_cols = dict.fromkeys(("base_f1", "shuffled_f1", "importance"), "double")
    report = literal_table(
        examples.frame.sparkSession,
        rows,
        {"feature": "string", "test_rows": "bigint", **f1_cols},
    )
    return with_rank(
        bounded(report, len(rows)),
        [score_desc("importance"), "feature"],
        "feature_rank",
    )


def _build_permuted_variants(
    paired_df: DataFrame, num_rows: int, features: Sequence[str]
) -> DataFrame:
    """Explode each example into the original (``_variant`` 0) and one copy per feature with the paired row's value."""
    count = len(features) + 1
    variant = F.col("_variant")
    num_tasks = task_count(paired_df.sparkSession, num_rows * count * _SCORING_COST)
    # Spark may optimise away a repartition on the preceding join key, then size tasks by their small byte count.
    copies = paired_df.repartition(num_tasks, "example_id").withColumn(
        "_variant", F.explode(F.lit(list(range(count))))
    )
    feature_cols = [
        F.when(variant == i, F.col("_given")[name]).otherwise(column(name)).alias(name)
        for i, name in enumerate(features, start=1)
    ]
    return copies.select(
        (F.col("_place") * count + variant).alias("example_id"),
        "_variant",
        LABEL,
        *feature_cols
    )
