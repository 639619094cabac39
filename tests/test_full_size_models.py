"""Held-out accuracy of the model queries at their full settings. These take minutes, so they need ``--slow``."""

import numpy as np
import pytest

from lodgelens.models import families
from lodgelens.plans.scoring.queries import score_request_batch
from lodgelens.plans.training import queries
from lodgelens.streaming.queries import stream_request_scoring
from tests.support.examples import CLASSES, macro_f1, load_complete_examples
from tests.support.frames import assert_same_rows, index_by_key

pytestmark = pytest.mark.slow

MIN_F1 = 0.45


@pytest.fixture(scope="module")
def held_out(data_dir):
    return load_complete_examples(data_dir, "test_examples")


@pytest.mark.parametrize(
    "query",
    [
        queries.forest_classifier,
        queries.early_stopped_boosting,
        queries.boosted_classifier,
        queries.column_sampled_boosting,
        queries.class_weighted_boosting,
    ],
)
def test_tree_ensembles(spark, data_dir, held_out, query):
    rows = sorted(query(spark, data_dir).collect())
    assert [(row.example_id, row.actual) for row in rows] == list(
        zip(held_out.example_id, held_out.rating_category)
    )
    probabilities = np.array([row.probabilities for row in rows])
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert [row.predicted for row in rows] == [
        CLASSES[label] for label in probabilities.argmax(axis=1)
    ]
    assert macro_f1(held_out.rating_category, [row.predicted for row in rows]) >= MIN_F1


def test_random_search_suite(spark, data_dir):
    rows = queries.train_random_search_suite(spark, data_dir).collect()
    assert len({(row.model_name, *row.settings) for row in rows}) == len(rows) == 34
    best_scores = {row.model_name: row.test_f1_macro for row in rows if row.is_best}
    assert (
        best_scores.pop("knn") >= 0.4
        and len(best_scores) == 3
        and min(best_scores.values()) >= MIN_F1
    )


def test_feature_importance(spark, data_dir):
    top_ranked = index_by_key(
        queries.feature_importance(spark, data_dir), "feature_rank"
    )[1]
    assert (
        top_ranked.feature == "amenity_count"
        and top_ranked.importance > 0.08
        and top_ranked.base_f1 >= MIN_F1
    )


def test_tuned_logistic_regression(spark, data_dir, held_out):
    [run] = queries.train_tuned_model(spark, data_dir).collect()
    confusion_matrix = np.reshape(run.confusion, (3, 3))
    assert (
        confusion_matrix.sum(axis=1).tolist()
        == held_out.rating_category.value_counts()[CLASSES].tolist()
    )
    assert run.test_accuracy == pytest.approx(
        np.trace(confusion_matrix) / len(held_out)
    )
    assert (
        run.best_c in families.LOGISTIC_REGRESSION.grid["c"]
        and run.test_f1_macro >= MIN_F1
    )


def test_fixed_suite(spark, data_dir, held_out):
    runs = index_by_key(queries.train_fixed_suite(spark, data_dir), "model_name")
    assert [run for run in runs.values() if run.is_default] == [
        max(runs.values(), key=lambda run: run.cv_f1_macro)
    ]
    majority_predictions = [
        load_complete_examples(data_dir).rating_category.mode()[0]
    ] * len(held_out)
    assert runs.pop("baseline").test_f1_macro == pytest.approx(
        macro_f1(held_out.rating_category, majority_predictions)
    )
    assert all(run.test_f1_macro >= MIN_F1 for run in runs.values())


def test_batch_and_streaming_predictions_match(spark, data_dir):
    batch_df = score_request_batch(spark, data_dir).selectExpr(
        "request_id", "status", "predicted", "probabilities[0]"
    )
    stream_df = stream_request_scoring(spark, data_dir).select(
        "request_id", "status", "predicted", "probability"
    )
    assert_same_rows(stream_df, batch_df)
