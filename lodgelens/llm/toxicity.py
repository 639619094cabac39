"""Toxicity scores from gradient-boosted trees over dense features, calibrated by isotonic regression.

The lexicons behind the features are partly learned from the labels. A lexicon always fits the documents that it
was learned from too well, so each training document gets its features from lexicons learned on the other folds.
The trees then learn from all folds but one, and that one calibrates them.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens import presets
from lodgelens.functions.columns import column, unique_column_name
from lodgelens.llm.documents import text_of
from lodgelens.llm.tasks import (
    Columns,
    make_arrow_udf,
    flatten_list_column,
    to_list_column,
    map_batches,
    offsets_to_parent_indices,
    prepare_session,
)
from lodgelens.llm.toxicity_features import (
    FEATURES,
    Lexicons,
    features,
    extract_term_hashes,
)
from lodgelens.llm.words import Words, rolling_hashes
from lodgelens.operators.joins import join_lookup
from lodgelens.operators.sampling import bounded_sample
from lodgelens.sources.tables import literal_table
from lodgelens.sources.workspace import checkpoint

_FOLDS, _CALIBRATION_FOLD = 5, 0
_MAX_TERMS = 100_000
_TREE_ROWS_PER_TASK = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """Without ``trees``, which need examples of both classes, every text scores the ``base_rate``."""

    base_rate: float
    lexicons: Lexicons | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 40_000,
        trees: int = 20,
        depth: int = 3,
    ) -> "ToxicityModel":
        """Learn from at most ``max_examples`` documents, drawn by hash from those with a ``toxic`` label of 0 or 1.

        Null ids and other labels are ignored, and a document with both labels is toxic. Of documents that are
        copies or near copies of each other, mostly one is used.
        """
        examples = checkpoint(_build_training_examples(docs, labels, max_examples))
        sizes = np.zeros((_FOLDS, 2))
        for fold, toxic, count in examples.groupBy("fold", "toxic").count().collect():
            sizes[fold, toxic] = count
        base_rate = float(sizes[:, 1].sum() / max(1, sizes.sum()))
        if not np.delete(sizes, _CALIBRATION_FOLD, axis=0).sum(axis=0).all():
            return cls(base_rate)

        *out_of_fold, lexicons = _learn_lexicons(examples, sizes)
        featured = _with_features(examples, out_of_fold, "features", "fold").drop(
            "text"
        )
        tasks = int(sizes.sum()) // _TREE_ROWS_PER_TASK + 1
        featured = checkpoint(
            featured.repartitionByRange(tasks, "sketch").sortWithinPartitions(
                "sketch", "toxic"
            )
        )
        booster = GBTClassifier(
            labelCol="toxic", maxIter=trees, maxDepth=depth, maxBins=256, stepSize=0.3
        )
        # A leaf has to be larger than any run of wrong labels that chance could put together.
        booster.setParams(
            minInstancesPerNode=max(2, int(sizes.sum() ** 0.5 / 2)), seed=presets.SEED
        )
        boosted = booster.fit(
            featured.filter(F.col("fold") != _CALIBRATION_FOLD).coalesce(tasks)
        )

        unseen = boosted.transform(featured.filter(F.col("fold") == _CALIBRATION_FOLD))
        # Two certain cases pin the ends of the curve, however few documents there are to calibrate on.
        ends = literal_table(
            docs.sparkSession, [(0.0, 0), (1.0, 1)], {"raw": "double", "toxic": "int"}
        )
        points = ends.union(unseen.select(vector_to_array("probability")[1], "toxic"))
        return cls(
            base_rate,
            lexicons,
            boosted,
            IsotonicRegression(featuresCol="raw", labelCol="toxic").fit(points),
        )

    def score(self, docs: DataFrame, name: str = "toxicity") -> DataFrame:
        """Add the probability that each ``text`` is toxic. Nothing but the text is read, and nothing is shuffled."""
        if self.trees is None:
            return docs.withColumn(name, F.lit(self.base_rate))
        vector, votes, raw, calibrated = (
            unique_column_name(docs, f"_{each}")
            for each in ("vector", "votes", "raw", "score")
        )
        trees = self.trees.copy().setFeaturesCol(vector).setProbabilityCol(votes)
        trees.setPredictionCol("").setRawPredictionCol("")
        calibration = (
            self.calibration.copy().setFeaturesCol(raw).setPredictionCol(calibrated)
        )

        voted = trees.transform(_with_features(docs, [self.lexicons], vector))
        scored = calibration.transform(voted.withColumn(raw, vector_to_array(votes)[1]))
        return scored.select(
            *map(column, docs.drop(name).columns), F.col(calibrated).alias(name)
        )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """The rows that score below the threshold, with their columns unchanged."""
    name = unique_column_name(docs, "_toxicity")
    return model.score(docs, name).filter(F.col(name) < threshold).drop(name)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Labelled texts, one per ``sketch`` and label. The sketch is a min-hash, which near copies mostly share."""
    usable = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "try_cast(toxic AS int) AS toxic"
    )
    per_id = (
        usable.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    chosen = bounded_sample(per_id, max_examples, ["doc_id"], "toxicity examples")
    texts = docs.select(F.col("doc_id").cast("long"), text_of().alias("text"))
    sketch = make_arrow_udf(docs.sparkSession, _minhash_sketches, "long")("text")
    sketched = join_lookup(texts, chosen, ["doc_id"], "inner").withColumn(
        "sketch", sketch
    )
    examples = sketched.groupBy("sketch", "toxic").agg(F.min("text").alias("text"))
    return examples.withColumn("fold", F.pmod("sketch", F.lit(_FOLDS)).cast("int"))


def _minhash_sketches(texts: pa.Array) -> pa.Array:
    """The lowest hash of each text's runs of four words, or of its words if it has fewer."""
    words = Words.of(texts, lower=True)
    hashes, (starts, bounds) = words.hashes(), words.run_starts(4)
    of_runs, of_words = np.full((2, len(texts)), np.iinfo(np.int64).max)
    np.minimum.at(
        of_runs,
        offsets_to_parent_indices(bounds),
        rolling_hashes(hashes, 4)[starts].view(np.int64),
    )
    np.minimum.at(
        of_words, offsets_to_parent_indices(words.bounds), hashes.view(np.int64)
    )
    return pa.array(np.where(words.counts >= 4, of_runs, of_words))


def _learn_lexicons(examples: DataFrame, sizes: np.ndarray) -> list[Lexicons]:
    """The lexicons learned without each fold in turn, and last those learned from all folds."""
    counts = map_batches(
        examples, _count_terms, "term long, is_stem boolean, cell int, documents long"
    )
    cells = [
        F.sum(F.when(F.col("cell") == cell, F.col("documents")).otherwise(0))
        for cell in range(2 * _FOLDS)
    ]
    clean, toxic = (sum(cells[label::2]) for label in (0, 1))
    lift = toxic / (clean + 1) * float(sizes[:, 0].sum() / sizes[:, 1].sum())
    terms = counts.groupBy("term", "is_stem").agg(
        F.array(cells).alias("cells"), toxic.alias("n"), lift.alias("lift")
    )
    found = (
        terms.filter("n >= 2 AND lift >= 2")
        .orderBy(F.desc("n"), "term")
        .limit(_MAX_TERMS)
        .toArrow()
    )

    hashes = found["term"].to_numpy().view(np.uint64)
    is_stem = found["is_stem"].to_numpy()
    holders = flatten_list_column(found["cells"].combine_chunks())[0].reshape(
        -1, _FOLDS, 2
    )
    learned = []
    for used in (*~np.eye(_FOLDS, dtype=bool), np.ones(_FOLDS, bool)):
        sure, likely = _select_toxic_terms(
            holders[:, used].sum(axis=1), sizes[used].sum(axis=0)
        )
        tiers, kinds = {"sure": sure, "likely": likely}, {
            "words": ~is_stem,
            "stems": is_stem,
        }
        learned.append(
            Lexicons.of(
                {f"{t}_{k}": hashes[tiers[t] & kinds[k]] for t in tiers for k in kinds}
            )
        )
    return learned


def _count_terms(batch: pa.RecordBatch) -> Columns:
    """The documents per term in each ``cell``, which is a fold and a label."""
    cells = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
    terms = extract_term_hashes(batch["text"])
    parts = []
    for cell in np.unique(cells):
        for is_stem in (False, True):
            held = np.concatenate(
                [terms[row][is_stem] for row in np.flatnonzero(cells == cell)]
            )
            values, counts = np.unique(held.view(np.int64), return_counts=True)
            parts.append(
                (
                    values,
                    np.full(len(values), is_stem),
                    np.full(len(values), cell),
                    counts,
                )
            )
    return dict(
        zip(
            ("term", "is_stem", "cell", "documents"),
            map(np.concatenate, zip(*parts)),
            strict=True,
        )
    )


def _select_toxic_terms(
    holders: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Which terms surely mark toxic documents, and which likely do, from their clean and their toxic holders.

    The evidence is the log-likelihood ratio of a term's own share of toxic holders over the overall share.
    """
    expected = holders.sum(axis=1, keepdims=True) * (sizes + 0.5) / (sizes.sum() + 1)
    evidence = (
        holders * np.log(np.maximum(holders, 1) / np.maximum(expected, 1e-9))
    ).sum(axis=1)
    lift = holders[:, 1] / (holders[:, 0] + 0.5) * (sizes[0] + 0.5) / (sizes[1] + 0.5)
    # More documents bring more terms that lean one way by chance, so the bar rises with their number.
    bar = np.log(sizes.sum() + 2)
    return (evidence >= 2 * bar) & (lift >= 20), (evidence >= 1.25 * bar) & (lift >= 4)


def _with_features(
    docs: DataFrame, lexicons: list[Lexicons], name: str, choice: str | None = None
) -> DataFrame:
    """Add each text's feature vector, made with the lexicons that column ``choice`` numbers, or with the first."""
    prepare_session(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(lexicons)

    def featurised(texts: pa.Array, choices: pa.Array) -> pa.Array:
        matrix = np.zeros((len(texts), len(FEATURES)))
        for chosen in choices.unique().to_pylist():
            rows = np.flatnonzero(choices.to_numpy() == chosen)
            matrix[rows] = features(texts.take(rows), shared.value[chosen])
        return to_list_column(matrix.ravel(), np.arange(len(texts) + 1) * len(FEATURES))

    values = make_arrow_udf(docs.sparkSession, featurised, "array<double>")(
        text_of(), choice or F.lit(0)
    )
    return docs.withColumn(name, array_to_vector(values))
