"""Tests for every model query on a small synthetic dataset. See ``test_full_size_models`` for full runs on stored data."""

from functools import partial

import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import functions as F

from lodgelens import schemas
from lodgelens.models import classifiers, families
from lodgelens.models.encoding import TrainingSet
from lodgelens.models.importance import permutation_importance
from lodgelens.models.trained import TrainedModel
from lodgelens.plans.scoring.queries import score_request_batch
from lodgelens.plans.training import queries
from lodgelens.sources.tables import load, table_path, write_table
from lodgelens.streaming.queries import stream_request_scoring
from tests.support.examples import CLASSES, generate_examples
from tests.support.frames import (
    assert_same_rows,
    index_by_key,
    records,
    override_size_limits,
)

TRAIN_ROWS, TEST_ROWS = 200, 60
SMALL_ENSEMBLE_PARAMS = {
    GBTClassifier: {"maxIter": 3},
    RandomForestClassifier: {"numTrees": 20},
}

ENSEMBLE_PARAMS = {
    "forest_classifier": {
        "numTrees": 200,
        "maxDepth": 20,
        "minInstancesPerNode": 2,
        "featureSubsetStrategy": "sqrt",
    },
    "boosted_classifier": {
        "maxIter": 200,
        "maxDepth": 5,
        "stepSize": 0.05,
        "subsamplingRate": 0.9,
    },
    "column_sampled_boosting": {
        "maxIter": 250,
        "maxDepth": 7,
        "stepSize": 0.05,
        "featureSubsetStrategy": "0.9",
    },
    "class_weighted_boosting": {
        "maxIter": 250,
        "maxDepth": 7,
        "stepSize": 0.07,
        "weightCol": "weight",
    },
    "early_stopped_boosting": {
        "maxIter": 250,
        "maxDepth": 10,
        "stepSize": 0.1,
        "minInstancesPerNode": 50,
    },
}


@pytest.fixture(scope="module")
def plain_dir(spark, tiny_dir, tmp_path_factory):
    """Write a dataset with two classes that differ only in amenity count and return its directory."""
    output_dir, [base_example] = str(
        tmp_path_factory.mktemp("plain")
    ), generate_examples(1)
    examples = [
        base_example
        | {
            "example_id": i,
            "amenity_count": 20 * (i % 2),
            "rating_category": CLASSES[i % 2],
        }
        for i in range(TRAIN_ROWS + TEST_ROWS)
    ]
    for name, rows in (
        ("train_examples", examples[:TRAIN_ROWS]),
        ("test_examples", examples[TRAIN_ROWS:]),
    ):
        write_table(
            records(spark, schemas.EXAMPLES, rows).coalesce(1),
            table_path(output_dir, name),
        )
    write_table(
        load(spark, tiny_dir, "score_requests"),
        table_path(output_dir, "score_requests"),
    )
    return output_dir


@pytest.fixture(autouse=True)
def requested(monkeypatch):
    """Capture estimators as configured by the queries, then fit smaller ensembles since a few trees are enough here."""
    estimators, original_fit = [], classifiers._fit

    def fit_small_ensemble(estimator, *args):
        estimators.append(estimator.copy())
        return original_fit(
            estimator.setParams(**SMALL_ENSEMBLE_PARAMS.get(type(estimator), {})), *args
        )

    monkeypatch.setattr(classifiers, "_fit", fit_small_ensemble)
    return estimators


@pytest.mark.parametrize("name", ENSEMBLE_PARAMS)
def test_tree_ensembles(spark, plain_dir, requested, name):
    rows = getattr(queries, name)(spark, plain_dir).collect()
    assert len(rows) == TEST_ROWS and all(row.predicted == row.actual for row in rows)
    assert {
        param: requested[0].getOrDefault(param) for param in ENSEMBLE_PARAMS[name]
    } == ENSEMBLE_PARAMS[name]
    if name == "early_stopped_boosting":
        assert {row.rounds for row in rows} == {
            SMALL_ENSEMBLE_PARAMS[GBTClassifier]["maxIter"]
        }


def test_only_predictive_feature_has_nonzero_importance(spark, plain_dir):
    top_row, *other_rows = sorted(
        queries.feature_importance(spark, plain_dir).collect(),
        key=lambda row: row.feature_rank,
    )
    assert (
        top_row[:3] == ("amenity_count", TEST_ROWS, 1.0)
        and 0.3 < top_row.importance == 1 - top_row.shuffled_f1 < 0.7
    )
    assert [(row.feature, row.importance, row.feature_rank) for row in other_rows] == [
        (name, 0.0, rank)
        for rank, name in enumerate(
            sorted(set(schemas.MODEL_FEATURES) - {"amenity_count"}), start=2
        )
    ]


def test_permutation_importance_limits_rows_per_partition(
    spark, plain_dir, monkeypatch
):
    examples_df = load(spark, plain_dir, "train_examples")
    model = TrainedModel.fit(families.BASELINE, TrainingSet.of(examples_df))
    original_predict = TrainedModel.predict
    partition_sizes = []

    def record_sizes_and_predict(model, permuted_df):
        partition_sizes.extend(
            row_count
            for _, row_count in permuted_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        return original_predict(model, permuted_df)

    monkeypatch.setattr(TrainedModel, "predict", record_sizes_and_predict)
    with override_size_limits(spark, small_table_rows=50, rows_per_task=500):
        permutation_importance(model, examples_df)
    assert sum(partition_sizes) == 15 * TRAIN_ROWS and max(partition_sizes) <= 250


def test_random_search_suite_reports_all_trials_and_evaluates_best_on_test_set(
    spark, plain_dir, monkeypatch
):
    # Use two candidates per family instead of ten; the full search is covered by a separate slow test.
    grids = {"early_stopped_boosting": {"rounds": (2, 3), "min_leaf": (5,)}}
    monkeypatch.setattr(
        queries, "train_models", partial(queries.train_models, grids=grids, draws=2)
    )
    trials = index_by_key(
        queries.train_random_search_suite(spark, plain_dir),
        "model_name",
        "candidate_no",
    )
    assert len(trials) == 8 and trials["early_stopped_boosting", 2].settings == [
        "max_rounds=3",
        "min_leaf=5",
    ]
    for (name, _), trial in trials.items():
        assert (trial.train_rows, len(trial.fold_f1)) == (TRAIN_ROWS, 3)
        assert trial.is_best == (
            trial
            is max(trials[name, 1], trials[name, 2], key=lambda row: row.cv_f1_macro)
        )
        assert trial.test_f1_macro == (1.0 if trial.is_best else None)


def test_tuned_model_and_fixed_suite(spark, plain_dir):
    [tuned_run] = queries.train_tuned_model(spark, plain_dir).collect()
    assert (tuned_run.train_rows, tuned_run.cv_f1_macro, tuned_run.confusion) == (
        TRAIN_ROWS,
        1.0,
        [30, 0, 0, 30],
    )
    runs_df = queries.train_fixed_suite(spark, plain_dir).select(
        "model_name", "test_accuracy", "is_default"
    )
    expected = [
        ("baseline", 0.5, False),
        ("logistic_regression", 1.0, True),
        ("random_forest", 1.0, False),
    ]
    assert_same_rows(runs_df, expected)


def test_batch_and_streaming_predictions_match(spark, plain_dir):
    batch_df = score_request_batch(spark, plain_dir).selectExpr(
        "request_id", "status", "predicted", "probabilities[0]"
    )
    stream_df = stream_request_scoring(spark, plain_dir).select(
        "request_id", "status", "predicted", "probability"
    )
    assert_same_rows(stream_df, batch_df)
