"""Tests for feature encoding, model fitting, persistence, tuning and the training job."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from lodgelens import schemas
from lodgelens.models import families
from lodgelens.models.classifiers import fit_estimator
from lodgelens.models.encoding import TrainingSet
from lodgelens.models.families import Family
from lodgelens.models.runs import RunLog
from lodgelens.models.trained import ModelStore, TrainedModel
from lodgelens.plans.training import queries
from lodgelens.plans.training.job import train_models
from lodgelens.session import MAX_FIT_ROWS
from lodgelens.sources import files
from lodgelens.sources.tables import table_path, write_table
from lodgelens.sources.workspace import stage
from tests.support.examples import (
    CLASSES,
    Dense,
    macro_f1,
    generate_examples,
    load_complete_examples,
)
from tests.support.frames import assert_same_rows, records, session_settings

# The label depends on a single feature, so a few shallow trees are enough to learn it.
SMALL_ENSEMBLE_PARAMS = {"rounds": 4, "trees": 20, "max_depth": 4}


@pytest.fixture(scope="module")
def train(spark):
    return records(spark, schemas.EXAMPLES, generate_examples(600))


@pytest.fixture(scope="module")
def held_out(spark):
    examples = generate_examples(150, seed=2, first_id=1001)
    examples[0] |= {"city": "unseen", "neighbourhood": "unseen"}
    return records(
        spark,
        schemas.EXAMPLES,
        [*examples, examples[0] | {"example_id": 1000, "rating_category": "Other"}],
    )


@pytest.fixture(scope="module")
def training(train):
    return TrainingSet.of(train)


@pytest.fixture(scope="module")
def examples_dir(train, held_out, tmp_path_factory):
    directory = str(tmp_path_factory.mktemp("examples"))
    write_table(train, table_path(directory, "train_examples"))
    write_table(held_out, table_path(directory, "test_examples"))
    return directory


def softmax(logits):
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def test_model_matrix(spark, data_dir):
    train = load_complete_examples(data_dir)
    expected = []
    for split, examples in (
        ("train", train),
        ("test", load_complete_examples(data_dir, "test_examples")),
    ):
        dense = Dense.of(examples, train)
        for example_id, label, vector in zip(
            dense.ids.tolist(), dense.labels, dense.vectors
        ):
            indices = np.flatnonzero(vector[:-10]).tolist()
            expected.append(
                (
                    split,
                    example_id,
                    CLASSES.index(label),
                    len(vector) - 10,
                    indices,
                    vector[-10:].tolist(),
                )
            )
    assert_same_rows(queries.model_matrix(spark, data_dir), expected)


def test_logistic_regression_matches_newtons_method(spark, data_dir):
    train = Dense.of(load_complete_examples(data_dir))
    test = Dense.of(
        load_complete_examples(data_dir, "test_examples"),
        load_complete_examples(data_dir),
    )
    x = np.c_[train.vectors, np.ones(len(train.ids))]
    y = train.labels[:, None] == np.array(CLASSES)
    weights = y @ (len(x) / (3 * y.sum(axis=0)))
    penalty = np.tile(np.r_[np.ones(x.shape[1] - 1), 1e-9], 3)
    beta = np.zeros((3, x.shape[1]))
    for _ in range(8):
        p = softmax(x @ beta.T)
        gradient = (((p - y) * weights[:, None]).T @ x).ravel() + penalty * beta.ravel()
        hessian_blocks = [
            [(x.T * weights * p[:, a] * ((a == b) - p[:, b])) @ x for b in range(3)]
            for a in range(3)
        ]
        beta -= np.linalg.solve(
            np.block(hessian_blocks) + np.diag(penalty), gradient
        ).reshape(beta.shape)

    actual = sorted(queries.logistic_classifier(spark, data_dir).collect())
    expected = softmax(np.c_[test.vectors, np.ones(len(test.ids))] @ beta.T)
    assert (
        np.abs(np.array([row.probabilities for row in actual]) - expected).max() < 0.01
    )
    assert macro_f1(test.labels, [row.predicted for row in actual]) >= 0.45


@pytest.mark.parametrize("name", families.FAMILIES)
def test_each_family_learns_and_predicts_the_same_after_reloading(
    spark, training, held_out, tmp_path, name
):
    family = families.FAMILIES[name]
    model = TrainedModel.fit(
        family,
        training,
        {
            key: SMALL_ENSEMBLE_PARAMS.get(key, value)
            for key, value in family.fixed.items()
        },
    )
    rows = sorted(model.predict(held_out).collect())
    probabilities = np.array([row.probabilities for row in rows])
    assert probabilities.shape == (151, 3) and probabilities.min() >= 0
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert [row.predicted for row in rows] == [
        CLASSES[i] for i in probabilities.round(9).argmax(axis=1)
    ]
    assert rows[0].probabilities == rows[1].probabilities
    score = macro_f1(
        [row.rating_category for row in rows[1:]], [row.predicted for row in rows[1:]]
    )
    assert score < 0.3 if name == "baseline" else score > 0.45

    store = ModelStore(spark, str(tmp_path))
    store.save(model)
    assert_same_rows(store.load(name).predict(held_out), rows)


def test_model_family_supports_any_spark_ml_classifier(training, held_out):
    def fit_tree(training, depth):
        return fit_estimator(
            training, DecisionTreeClassifier(maxDepth=depth, weightCol="weight")
        )

    rows = (
        TrainedModel.fit(Family("tree", fit_tree, fixed={"depth": 2}), training)
        .predict(held_out)
        .collect()
    )
    assert np.mean([row.predicted == row.rating_category for row in rows]) > 0.7


def test_boosting_stops_early_when_validation_loss_increases(training):
    model = TrainedModel.fit(
        families.EARLY_STOPPED_BOOSTING, training, {"rounds": 250, "learning_rate": 1.0}
    )
    assert max(booster.getNumTrees for booster in model.classifier.models.stages) < 20


def test_single_class_is_always_predicted_and_empty_training_set_raises(
    train, held_out
):
    single_class = TrainingSet.of(train.filter("rating_category = 'High Rating'"))
    predictions = TrainedModel.fit(families.GRADIENT_BOOSTING, single_class).predict(
        held_out
    )
    assert_same_rows(
        predictions.select("predicted", "probabilities").distinct(),
        [("High Rating", [1.0])],
    )
    with pytest.raises(ValueError, match="no usable training examples"):
        TrainedModel.fit(families.BASELINE, TrainingSet.of(train.limit(0)))


def test_supports_more_than_100_classes(spark, tmp_path):
    examples = [
        row | {"rating_category": f"class {i % 101:03}"}
        for i, row in enumerate(generate_examples(205))
    ]
    for name in ("train_examples", "test_examples"):
        examples_df = write_table(
            records(spark, schemas.EXAMPLES, examples), table_path(tmp_path, name)
        )
    assert {
        row.predicted for row in queries.majority_baseline(spark, tmp_path).collect()
    } == {"class 000"}
    forest = TrainedModel.fit(
        families.RANDOM_FOREST,
        TrainingSet.of(examples_df),
        {"trees": 2, "max_depth": 2},
    )
    assert len(forest.predict(examples_df).first().probabilities) == 101


def test_trees_are_fitted_on_bounded_stratified_sample(spark, training):
    assert training.bounded is training
    with session_settings(spark, {MAX_FIT_ROWS: 100}):
        limited = replace(training)
        repartitioned = replace(
            training, table=stage(training.table.frame.repartition(5))
        )
        forest = TrainedModel.fit(
            families.RANDOM_FOREST, limited, {"trees": 5, "min_leaf": 60}
        )
        assert_same_rows(limited.bounded.table.frame, repartitioned.bounded.table.frame)
    sample_counts = Counter(row.label for row in limited.bounded.model_rows.collect())
    assert [sample_counts[label] for label in range(3)] == [
        size // 6 for size in training.class_sizes
    ]
    # Unlike the full 600 rows, 100 rows cannot split into two leaves of 60, so each tree is a single node.
    assert forest.classifier.models.stages[0].totalNumNodes == 5


def test_plain_and_blended_encodings_produce_same_vectors(training):
    plain, blended = (
        training.encoding.with_vector(training.table.frame, blend).collect()
        for blend in (False, True)
    )
    expected = Dense.of(load_complete_examples(generate_examples(600))).vectors
    for rows in (plain, blended):
        np.testing.assert_allclose(
            [row.features.toArray() for row in sorted(rows)], expected, atol=1e-12
        )


def test_interrupted_publish_keeps_previous_default_model(
    spark, training, tmp_path, monkeypatch
):
    store = ModelStore(spark, str(tmp_path))
    write_bytes = files.write_bytes
    store.publish(store.save(TrainedModel.fit(families.BASELINE, training)))
    new_model = store.save(TrainedModel.fit(families.KNN, training))

    def fail_mid_write(spark, path, content):
        write_bytes(spark, path, content[:5])
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_bytes", fail_mid_write)
        store.publish(new_model)
    assert store.load().name == "baseline"
    store.publish(new_model)
    assert store.load().name == "knn"


def test_random_search_samples_ten_distinct_candidates_deterministically():
    candidates = families.RANDOM_FOREST.candidates("random")
    assert candidates == families.RANDOM_FOREST.candidates("random")
    assert len({tuple(params.values()) for params in candidates}) == 10
    assert all(
        params in families.RANDOM_FOREST.candidates("grid") for params in candidates
    )


def test_suite_logs_every_run_and_continues_after_failure(
    spark, examples_dir, tmp_path
):
    broken = Family("broken", lambda training: 1 / 0)
    grids = {"logistic_regression": {"c": [1e-4, 1.0]}}
    models = [broken, "baseline", "logistic_regression"]
    suite = train_models(
        spark, examples_dir, str(tmp_path), models, search="grid", grids=grids, folds=2
    )
    failed, baseline, tuned = suite.runs
    assert suite.failed == [failed] and "ZeroDivisionError" in failed.error
    assert suite.default is tuned and tuned.params == {"c": 1.0}
    assert (
        ModelStore(spark, str(tmp_path / "models")).load().name == "logistic_regression"
    )

    assert (
        tuned.train_rows,
        tuned.test_rows,
        tuned.feature_count,
        len(tuned.classes),
    ) == (600, 151, 14, 4)
    confusion = np.reshape(tuned.confusion, (4, 4))
    assert tuned.metrics["test_accuracy"] == pytest.approx(np.trace(confusion) / 151)
    f1 = 2 * np.diag(confusion) / (confusion.sum(axis=0) + confusion.sum(axis=1))
    assert tuned.metrics["test_f1_macro"] == pytest.approx(f1.mean())
    assert {
        "train_f1_macro",
        "test_over_promise_rate",
        "test_recall_Medium Rating",
    } <= set(baseline.metrics)

    leaderboard = (
        RunLog(spark, str(tmp_path / "runs"))
        .leaderboard()
        .select("model_name", "run_status", "params", "run_rank")
    )
    expected = [("broken", "FAILED", {}, None), ("baseline", "FINISHED", {}, 2)]
    assert_same_rows(
        leaderboard, [*expected, ("logistic_regression", "FINISHED", {"c": "1.0"}, 1)]
    )


def test_balancing_presets_only_resample_training_rows(spark, examples_dir):
    rows = {
        row.balance_method: row
        for row in queries.train_balanced_suite(spark, examples_dir).collect()
    }
    class_sizes = Counter(
        example["rating_category"] for example in generate_examples(600)
    ).values()
    for method, ratio_pct in {
        "none": 0,
        "mild_smote": 50,
        "borderline": 60,
        "smote_tomek": 60,
    }.items():
        row, target_size = rows[method], max(class_sizes) * ratio_pct // 100
        assert (row.original_rows, row.test_rows) == (600, 151)
        assert row.added_rows == sum(max(target_size - size, 0) for size in class_sizes)
        assert row.removed_rows % 2 == 0 and (row.removed_rows > 0) == (
            method == "smote_tomek"
        )
        assert row.fitted_rows == 600 + row.added_rows - row.removed_rows
        assert row.test_f1_macro > 0.45 and row.medium_recall > 0.45


@pytest.mark.parametrize(
    ("options", "error", "message"),
    [
        ({"models": ["baseline", "oracle"]}, ValueError, "unknown model.* oracle"),
        ({"balance_methods": ["magic"]}, ValueError, "unknown balancing preset"),
        ({"search": "bayesian"}, ValueError, "unknown search"),
        ({"search": "grid", "folds": 0}, ValueError, "needs cross-validation"),
        ({}, FileNotFoundError, "train_examples"),
    ],
)
def test_invalid_arguments_are_rejected_before_training(
    spark, tmp_path, options, error, message
):
    with pytest.raises(error, match=message):
        train_models(spark, str(tmp_path), str(tmp_path), **options)
    assert not list(tmp_path.iterdir())
