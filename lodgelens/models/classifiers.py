"""Fit classifiers to a training set.

A fitted classifier adds a ``probabilities`` column to encoded examples, with one entry per training class in order.
Models are fitted on all examples unless ``spark.lodgelens.maxFitRows`` is set to cap the rows for tree ensembles.
Ensembles use Spark ML when the dense feature matrix is small; otherwise they are trained on the sparse encoding.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens import presets
from lodgelens.concurrency import get_fit_semaphore, map_concurrently
from lodgelens.models.boosting import Boosting, train_boosted_trees
from lodgelens.models.encoding import Encoding, TrainingSet
from lodgelens.models.forest import SPLIT_FEATURES, Forest
from lodgelens.models.trees import Bins, TreeRouter, Tree, blocks, to_matrix
from lodgelens.operators.splitting import stratified_split
from lodgelens.session import rows_per_task
from lodgelens.sources.tables import read_table, write_table
from lodgelens.sources.workspace import Staged, checkpoint, ship_package

VOTE_WEIGHTINGS = ("uniform", "distance")

# The maximum tree depth supported by Spark ML.
MAX_DEPTH = 30

# Boosters with the same values for these settings share the same binned examples.
BINNING_SETTINGS = ("split_points", "balanced", "holdout")

_SPLIT_POINTS = 31

# Spark ML jobs start faster, so prefer them for dense matrices of up to this many times ``rowsPerTask`` entries.
_DENSE_BOOSTING = 20
_DENSE_FOREST = 4

# A random forest task holds up to this many times ``rowsPerTask`` example-to-node assignments.
_TASK_POSITIONS = 40


@dataclass(frozen=True)
class ConstantClassifier:
    """A classifier that always predicts the same label."""

    encoding: Encoding
    label: int

    def with_probabilities(self, encoded_df: DataFrame) -> DataFrame:
        one_hot = [
            float(label == self.label) for label in range(len(self.encoding.classes))
        ]
        return encoded_df.withColumn("probabilities", F.lit(one_hot))

    def save(self, path: str) -> dict[str, Any]:
        return {"label": self.label}

    @classmethod
    def load(cls, encoding: Encoding, path: str, label: int) -> "ConstantClassifier":
        return cls(encoding, label)


@dataclass(frozen=True)
class SparkClassifier:
    """A multiclass Spark ML model, or one-vs-rest models whose probabilities are normalized to sum to 1."""

    encoding: Encoding
    models: PipelineModel

    @property
    def rounds(self) -> int:
        """The maximum number of trees across the per-class boosters."""
        return max(booster.getNumTrees for booster in self.models.stages)

    def with_probabilities(self, encoded_df: DataFrame) -> DataFrame:
        scored_df = self.models.transform(self.encoding.with_vector(encoded_df))
        outputs = [
            vector_to_array(F.col(model.getProbabilityCol()))
            for model in self.models.stages
        ]
        scores = (
            outputs[0]
            if len(outputs) == 1
            else F.array(*(output[1] for output in outputs))
        )
        scored_df = scored_df.select(*encoded_df.columns, scores.alias("scores"))
        return scored_df.select(
            *encoded_df.columns,
            _scores_to_probabilities("scores", len(self.encoding.classes)).alias(
                "probabilities"
            ),
        )

    def save(self, path: str) -> dict[str, Any]:
        self.models.save(path)
        return {}

    @classmethod
    def load(cls, encoding: Encoding, path: str) -> "SparkClassifier":
        return cls(encoding, PipelineModel.load(path))


@dataclass(frozen=True)
class TreeClassifier:
    """Tree ensembles over binned examples: one multiclass forest, or one booster per class."""

    encoding: Encoding
    bins: Bins
    ensembles: Sequence[Sequence[Tree]]

    @property
    def rounds(self) -> int:
        """The maximum number of trees across the per-class boosters."""
        return max(map(len, self.ensembles))

    def with_probabilities(self, encoded_df: DataFrame) -> DataFrame:
        bins, ensembles_bc = self.bins, self._shared

        @F.arrow_udf("array<double>")
        def predict_probabilities(scaled: pa.Array, codes: pa.Array) -> pa.Array:
            router = TreeRouter(bins, bins.of(to_matrix(scaled), to_matrix(codes)))
            sums = [
                sum(map(router.predict, trees), np.zeros(1))
                for trees in ensembles_bc.value
            ]
            scores = (
                sums[0]
                if len(sums) == 1
                else np.exp(-np.logaddexp(0, -2 * np.column_stack(sums)))
            )
            probs = scores / scores.sum(axis=1, keepdims=True)
            return pa.ListArray.from_arrays(
                np.arange(len(probs) + 1, dtype=np.int32) * len(probs.T), probs.ravel()
            )

        return encoded_df.withColumn(
            "probabilities", predict_probabilities("scaled", "codes")
        )

    @cached_property
    def _shared(self) -> Broadcast:
        spark = self.encoding.vocabulary.table.frame.sparkSession
        ship_package(spark)
        return spark.sparkContext.broadcast(self.ensembles)

    def save(self, path: str) -> dict[str, Any]:
        spark = self.encoding.vocabulary.table.frame.sparkSession
        ensembles_bc = self._shared
        tree_keys = [
            (ensemble_idx, i)
            for ensemble_idx, trees in enumerate(self.ensembles)
            for i in range(len(trees))
        ]

        def serialize_tree(key: tuple[int, int]) -> tuple:
            tree = ensembles_bc.value[key[0]][key[1]]
            return *key, tree.split.tolist(), tree.value.ravel().tolist()

        rows = spark.sparkContext.parallelize(tree_keys).map(serialize_tree)
        write_table(
            spark.createDataFrame(
                rows, "ensemble int, tree int, split array<int>, value array<double>"
            ),
            path,
        )
        return {
            "thresholds": self.bins.thresholds,
            "value_shape": self.ensembles[0][0].value.shape[1:],
        }

    @classmethod
    def load(
        cls, encoding: Encoding, path: str, thresholds: list, value_shape: list[int]
    ) -> "TreeClassifier":
        table = (
            read_table(encoding.vocabulary.table.frame.sparkSession, path)
            .toArrow()
            .sort_by("tree")
        )
        ensembles = [[] for _ in table["ensemble"].unique()]
        for ensemble_idx, split, value in zip(
            table["ensemble"], table["split"], table["value"], strict=True
        ):
            tree = Tree(
                split.values.to_numpy(),
                value.values.to_numpy().reshape(-1, *value_shape),
            )
            ensembles[ensemble_idx.as_py()].append(tree)
        return cls(encoding, Bins(encoding.vocabulary.sizes, thresholds), ensembles)


@dataclass(frozen=True)
class NeighbourClassifier:
    """A k-nearest-neighbours classifier whose training examples stay in a distributed table."""

    encoding: Encoding
    examples: Staged
    neighbours: int
    vote: str
    metric: str

    def with_probabilities(self, encoded_df: DataFrame) -> DataFrame:
        neighbours_df = self.encoding.search(self.metric).nearest(
            encoded_df, self.examples, self.neighbours
        )
        probs_df = compute_vote_probabilities(
            neighbours_df, len(self.encoding.classes), [(self.neighbours, self.vote)]
        )
        return encoded_df.join(
            probs_df.select("example_id", "probabilities"), "example_id"
        )

    def save(self, path: str) -> dict[str, Any]:
        write_table(self.examples.frame.select(*TrainingSet.COLUMNS), path)
        return {
            "rows": self.examples.rows,
            "neighbours": self.neighbours,
            "vote": self.vote,
            "metric": self.metric,
        }

    @classmethod
    def load(
        cls, encoding: Encoding, path: str, rows: int, **settings: Any
    ) -> "NeighbourClassifier":
        examples_df = read_table(encoding.vocabulary.table.frame.sparkSession, path)
        return cls(encoding, Staged(examples_df, rows, is_small=False), **settings)


Classifier = ConstantClassifier | SparkClassifier | TreeClassifier | NeighbourClassifier


def fit_majority(training: TrainingSet) -> ConstantClassifier:
    """Fit a majority-class baseline for other models to beat. Ties go to the first class by name."""
    return ConstantClassifier(
        training.encoding, training.class_sizes.index(max(training.class_sizes))
    )


def fit_logistic(
    training: TrainingSet, c: float = 1.0, max_iterations: int = 1000
) -> SparkClassifier:
    """Fit a class-balanced multinomial logistic regression with an L2 penalty of ``||w||^2 / (2 * c)``."""
    # Spark minimizes the mean loss rather than the sum, and the balanced weights sum to the row count.
    estimator = LogisticRegression(
        family="multinomial",
        regParam=1 / (c * training.table.rows),
        standardization=False,
        maxIter=max_iterations,
        weightCol="weight",
    )
    return fit_estimator(training, estimator)


def fit_forest(
    training: TrainingSet,
    trees: int = 200,
    max_depth: int = 20,
    min_leaf: int = 2,
    split_features: str = "sqrt",
) -> SparkClassifier | TreeClassifier:
    """Fit a class-balanced random forest. ``split_features`` is the feature subset strategy: ``sqrt`` or ``log2``."""
    estimator = RandomForestClassifier(
        numTrees=trees,
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf,
        featureSubsetStrategy=split_features,
        weightCol="weight",
        cacheNodeIds=True,
        seed=presets.SEED,
    )
    training = training.bounded
    if _dense_size(training) <= _DENSE_FOREST or split_features not in SPLIT_FEATURES:
        return fit_estimator(training, estimator)
    examples_df = training.table.frame
    weights = training.class_weights
    bins = Bins.learn(
        examples_df,
        training.encoding.vocabulary.sizes,
        weights,
        estimator.getMaxBins() - 1,
    )
    forest = Forest(bins, weights, max_depth, min_leaf, split_features)
    with get_fit_semaphore(training.spark):
        binned_rdd = blocks(examples_df, training.table.rows, bins)
        max_assignments = (
            _TASK_POSITIONS
            * rows_per_task(training.spark)
            * binned_rdd.getNumPartitions()
        )
        fitted_trees = forest.fit(
            binned_rdd,
            trees,
            most_together=max(1, max_assignments // training.table.rows),
        )
    return TreeClassifier(training.encoding, bins, [fitted_trees])


def fit_boosted(
    training: TrainingSet,
    rounds: int = Boosting.rounds,
    max_depth: int = Boosting.max_depth,
    learning_rate: float = Boosting.learning_rate,
    min_leaf: int = Boosting.min_leaf,
    row_share: float = Boosting.row_share,
    feature_share: float = Boosting.feature_share,
    split_points: int = _SPLIT_POINTS,
    balanced: bool = False,
    holdout: float = 0.0,
) -> SparkClassifier | TreeClassifier:
    """Fit gradient-boosted trees one-vs-rest, since Spark ML boosting only supports binary classification.

    ``holdout`` is the validation fraction for early stopping: a class stops as soon as its validation loss rises.
    """
    if needs_sparse_boosting(training):
        settings = {
            "rounds": rounds,
            "max_depth": max_depth,
            "learning_rate": learning_rate,
            "min_leaf": min_leaf,
        }
        settings |= {"row_share": row_share, "feature_share": feature_share}
        return fit_boosted_batch(training, [settings], split_points, balanced, holdout)[
            0
        ]

    training = training.bounded
    estimator = GBTClassifier(
        maxIter=rounds,
        maxDepth=max_depth,
        stepSize=learning_rate,
        minInstancesPerNode=min_leaf,
        subsamplingRate=row_share,
        featureSubsetStrategy="all" if feature_share == 1 else str(feature_share),
        maxBins=split_points + 1,
        seed=presets.SEED,
    )
    rows = training.model_rows
    if balanced:
        estimator.setWeightCol("weight")
    if holdout:
        rows = checkpoint(_with_holdout(rows, holdout))
        estimator.setParams(validationIndicatorCol="held_out", validationTol=0.0)

    def fit_one_vs_rest(label: int) -> Model:
        binary_df = rows.withColumn("label", F.expr(f"double(label = {label})"))
        return _fit(estimator.copy(), binary_df, f"probability_{label}")

    models = map_concurrently(
        training.spark, fit_one_vs_rest, range(len(training.class_sizes))
    )
    return SparkClassifier(training.encoding, PipelineModel(models))


def needs_sparse_boosting(training: TrainingSet) -> bool:
    """Return whether the training set is too large for Spark ML's dense vectors, so its boosters can be batched."""
    return _dense_size(training.bounded) > _DENSE_BOOSTING


def fit_boosted_batch(
    training: TrainingSet,
    candidates: Sequence[Mapping[str, Any]],
    split_points: int = _SPLIT_POINTS,
    balanced: bool = False,
    holdout: float = 0.0,
) -> list[TreeClassifier]:
    """Fit boosters on the sparse encoding in shared jobs. Each candidate holds the other ``fit_boosted`` settings."""
    training = training.bounded
    weights = training.class_weights if balanced else [1.0] * len(training.class_sizes)
    examples_df = (
        _with_holdout(training.table.frame, holdout)
        if holdout
        else training.table.frame
    )
    train_df = examples_df.filter("NOT held_out") if holdout else examples_df
    bins = Bins.learn(
        train_df, training.encoding.vocabulary.sizes, weights, split_points
    )
    models = [Boosting(bins, weights, **settings) for settings in candidates]
    with get_fit_semaphore(training.spark):
        binned_rdd = blocks(
            examples_df, training.table.rows, bins, margins=len(models) * len(weights)
        )
        boosters_by_model = train_boosted_trees(
            binned_rdd, models, stops_early=bool(holdout)
        )
    return [
        TreeClassifier(training.encoding, bins, boosters)
        for boosters in boosters_by_model
    ]


def fit_neighbours(
    training: TrainingSet,
    neighbours: int = 7,
    vote: str = "distance",
    metric: str = "euclidean",
) -> NeighbourClassifier:
    return NeighbourClassifier(
        training.encoding, training.table, neighbours, vote, metric
    )


def fit_estimator(training: TrainingSet, estimator: Estimator) -> SparkClassifier:
    """Fit any probabilistic Spark ML classifier. Balanced class weights are available in the ``weight`` column."""
    return SparkClassifier(
        training.encoding,
        PipelineModel([_fit(estimator, training.model_rows, "probability")]),
    )


def compute_vote_probabilities(
    neighbours_df: DataFrame, classes: int, vote_configs: Sequence[tuple[int, str]]
) -> DataFrame:
    """Compute each example's ``probabilities`` for every (neighbour count, weighting) pair, indexed by ``ballot``.

    ``distance`` weighting uses inverse distance. If an example has exact matches, only those neighbours count.
    """
    if unknown := {vote for _, vote in vote_configs} - set(VOTE_WEIGHTINGS):
        raise ValueError(
            f"unknown vote {unknown.pop()!r}; choose from {', '.join(VOTE_WEIGHTINGS)}"
        )
    weight_expr = "IF(bool_or(is_equal) OVER (PARTITION BY example_id), double(is_equal), try_divide(1, distance))"
    config_structs = ", ".join(
        f"struct({i}, {k}, '{vote}')" for i, (k, vote) in enumerate(vote_configs)
    )
    sum_exprs = (
        f"sum(IF(neighbour_label = {label}, IF(vote = 'uniform', 1, weight), 0))"
        for label in range(classes)
    )
    return (
        neighbours_df.withColumn("weight", F.expr(weight_expr))
        .selectExpr("*", f"inline(array({config_structs})) AS (ballot, voters, vote)")
        .filter("neighbour_rank <= voters")
        .groupBy("example_id", "label", "ballot")
        .agg(F.expr(f"array({', '.join(sum_exprs)}) AS votes"))
        .withColumn("probabilities", _scores_to_probabilities("votes", classes))
    )


def _dense_size(training: TrainingSet) -> float:
    """Return the number of entries in the dense feature matrix as a multiple of ``spark.lodgelens.rowsPerTask``."""
    n_features = training.encoding.vocabulary.width + len(training.encoding.scaling)
    return training.table.rows * n_features / rows_per_task(training.spark)


def _with_holdout(examples_df: DataFrame, fraction: float) -> DataFrame:
    split_df = stratified_split(
        examples_df, "example_id", ["label"], 1 - fraction, fraction
    )
    return split_df.withColumn("held_out", F.expr("split_name = 'test'"))


def _scores_to_probabilities(scores_col: str, classes: int) -> Column:
    """Normalize scores to sum to 1. Spark ML omits trailing classes with no training rows, so they default to 0."""
    entries = [f"coalesce(get({scores_col}, {label}), 0)" for label in range(classes)]
    return F.expr(
        f"transform(array({', '.join(entries)}), score -> score / ({' + '.join(entries)}))"
    )


def _fit(estimator: Estimator, rows: DataFrame, column: str) -> Model:
    """Fit a model and configure it to output only its probabilities, in ``column``."""
    with get_fit_semaphore(rows.sparkSession):
        model = estimator.fit(rows)
    if getattr(model, "hasSummary", False):
        # A binary model's training summary references the SparkSession, which cannot be serialized to tasks.
        model._java_obj.setSummary(rows.sparkSession._jvm.scala.Option.empty())
    return model.setProbabilityCol(column).setRawPredictionCol("").setPredictionCol("")
