"""Compare sparse random forests and gradient boosting with Spark ML on the same synthetic examples."""

import pickle
from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD

from lodgelens import schemas
from lodgelens.models import boosting, classifiers, families, trees
from lodgelens.models.classifiers import SparkClassifier, TreeClassifier
from lodgelens.models.encoding import TrainingSet
from lodgelens.models.trained import ModelStore, TrainedModel
from lodgelens.session import ROWS_PER_TASK
from lodgelens.sources.workspace import stage
from tests.support.examples import macro_f1, generate_examples
from tests.support.frames import assert_same_rows, records, session_settings

NUM_ROWS = 900


@pytest.fixture(scope="module")
def examples(spark):
    """Build examples with unique prices, so there are more distinct values than split points."""
    prices = np.random.default_rng(1).normal(size=NUM_ROWS).tolist()
    rows = [
        example | {"log_price": price}
        for example, price in zip(generate_examples(NUM_ROWS), prices)
    ]
    return records(spark, schemas.EXAMPLES, rows).coalesce(1)


@pytest.fixture(scope="module")
def training(examples):
    return TrainingSet.of(examples)


@pytest.fixture(autouse=True)
def as_if_wide(spark, monkeypatch):
    """Treat every training set as too large for dense vectors and split it into several blocks."""
    monkeypatch.setattr(classifiers, "_dense_size", lambda training: np.inf)
    with session_settings(spark, {ROWS_PER_TASK: 8 * NUM_ROWS}):
        yield


@pytest.fixture
def like_spark_ml(training, examples, monkeypatch):
    """Provide a helper that fits sparse and dense classifiers, asserts their probabilities match and returns both."""

    def fit_and_compare(family, **params):
        sparse = TrainedModel.fit(family, training, params)
        monkeypatch.setattr(classifiers, "_dense_size", lambda training: 0)
        dense = TrainedModel.fit(family, training, params)
        assert isinstance(sparse.classifier, TreeClassifier) and isinstance(
            dense.classifier, SparkClassifier
        )
        np.testing.assert_allclose(
            probabilities(sparse, examples), probabilities(dense, examples), atol=1e-6
        )
        return sparse.classifier, dense.classifier

    return fit_and_compare


def probabilities(model, examples):
    return np.array(
        [row.probabilities for row in sorted(model.predict(examples).collect())]
    )


def nodes(model):
    return [
        (tree.split.tolist(), tree.value.tolist())
        for ensemble in model.classifier.ensembles
        for tree in ensemble
    ]


@pytest.fixture
def passes(monkeypatch):
    """Record the task count of each pass over the example blocks."""
    task_counts, original_collect = [], RDD.collect

    def collect_spy(rdd):
        task_counts.append(rdd.getNumPartitions())
        return original_collect(rdd)

    monkeypatch.setattr(RDD, "collect", collect_spy)
    return task_counts


def test_boosting_probabilities_match_spark_ml(like_spark_ml):
    sparse, _ = like_spark_ml(
        families.COLUMN_SAMPLED_BOOSTING, rounds=3, max_depth=4, min_leaf=20
    )
    splits = np.concatenate(
        [tree.split for ensemble in sparse.ensembles for tree in ensemble]
    )
    assert ((splits >= 0) & (splits < sparse.bins.width)).any() and (
        splits >= sparse.bins.width
    ).any()


def test_sampled_boosting_is_independent_of_partitioning_and_merge_order(
    training, monkeypatch
):
    family = families.COLUMN_SAMPLED_BOOSTING
    params = {"rounds": 2, "max_depth": 3, "row_share": 0.9}
    sampled_nodes = nodes(
        TrainedModel.fit(family, training, params | {"feature_share": 0.5})
    )
    assert sampled_nodes != nodes(TrainedModel.fit(family, training, params))
    monkeypatch.setattr(boosting, "_DIRECT_PARTITIONS", 1)
    repartitioned = replace(training, table=stage(training.table.frame.repartition(5)))
    assert sampled_nodes == nodes(
        TrainedModel.fit(family, repartitioned, params | {"feature_share": 0.5})
    )


def test_bitmap_routing_matches_tree_traversal(monkeypatch):
    bins = trees.Bins([2], [[0.5, 1.5]])
    binned = bins.of(
        np.array([[0.0], [0.5], [1.0], [2.0], [2.0]]),
        np.array([[1], [0], [-1], [1], [-1]]),
    )
    tree = trees.Tree(np.array([2, 1, 3, -1, -1, -1, 1, -1, -1]), np.arange(9))
    assert trees.TreeRouter(bins, binned).predict(tree).tolist() == [3, 4, 5, 7, 8]
    monkeypatch.setattr(trees, "_BITMAP_NODES", 0)
    assert trees.TreeRouter(bins, binned).predict(tree).tolist() == [3, 4, 5, 7, 8]


def test_class_weights_and_split_points_match_spark_ml(like_spark_ml):
    sparse, _ = like_spark_ml(
        families.CLASS_WEIGHTED_BOOSTING,
        rounds=3,
        max_depth=3,
        min_leaf=20,
        split_points=64,
    )
    assert max(map(len, sparse.bins.thresholds)) == 64


def test_per_class_early_stopping_matches_spark_ml(like_spark_ml):
    family = families.EARLY_STOPPED_BOOSTING
    sparse, dense = like_spark_ml(
        family, rounds=30, max_depth=2, learning_rate=1.0, min_leaf=20
    )
    assert [len(ensemble) for ensemble in sparse.ensembles] == [
        booster.getNumTrees for booster in dense.models.stages
    ]
    assert 1 < sparse.rounds == dense.rounds < 30


@pytest.mark.parametrize(
    ("family", "settings"),
    [
        (families.RANDOM_FOREST, {"trees": 20}),
        (families.GRADIENT_BOOSTING, {"rounds": 2}),
    ],
)
def test_sparse_ensembles_predict_the_same_after_reloading(
    spark, training, examples, tmp_path, family, settings
):
    model = TrainedModel.fit(family, training, settings | {"max_depth": 4})
    unseen_df = examples.replace("neighbourhood 2", "unseen")
    rows = model.predict(unseen_df).collect()
    assert (
        macro_f1([row.rating_category for row in rows], [row.predicted for row in rows])
        > 0.45
    )
    np.testing.assert_allclose([sum(row.probabilities) for row in rows], 1)
    store = ModelStore(spark, str(tmp_path))
    store.save(model)
    reloaded = store.load(family.name)
    assert isinstance(reloaded.classifier, TreeClassifier)
    assert_same_rows(reloaded.predict(unseen_df), rows)


def test_histograms_resample_rows_each_round_and_use_one_bin_per_feature():
    n_rows = 20_000
    bins = trees.Bins([50_000], [[0.0]])
    binned = bins.of(np.zeros((n_rows, 1)), np.arange(n_rows)[:, None])
    scored_block = trees.ExampleBlock(
        0, binned, np.arange(n_rows) % 2, np.zeros(n_rows, bool)
    ), np.zeros((2, n_rows))
    booster = boosting.Boosting(
        bins, [1.0, 1.0], 5, 0.05, min_leaf=1, row_share=0.9, feature_share=1.0
    )
    root = {0: (np.array([trees.LEAF]), np.array([0]))}
    (first_bins, sums), (second_bins, _) = (
        booster._histograms(root, round_no, scored_block)[0] for round_no in (0, 1)
    )
    assert binned.shape == (2, n_rows) and sums[-1].sum() == pytest.approx(
        2 * 0.9 * n_rows, rel=0.01
    )
    assert len(np.intersect1d(first_bins, second_bins)) == pytest.approx(
        0.81 * n_rows, rel=0.02
    )


def test_trees_are_fitted_to_every_row_unless_a_limit_is_set(training):
    large_training = replace(training, table=replace(training.table, rows=10**9))
    assert large_training.bounded is large_training


def test_weighted_boosting_uses_at_most_one_task_per_core(spark, like_spark_ml, passes):
    cores = spark.sparkContext.defaultParallelism
    with session_settings(spark, {ROWS_PER_TASK: 12 * NUM_ROWS // cores}):
        like_spark_ml(
            families.CLASS_WEIGHTED_BOOSTING, rounds=2, max_depth=2, split_points=64
        )
    assert max(passes) <= cores


def test_weights_prevent_empty_leaves_without_row_counts(training, monkeypatch):
    family = families.CLASS_WEIGHTED_BOOSTING
    params = {"rounds": 2, "max_depth": 7}
    weight_only_nodes = nodes(TrainedModel.fit(family, training, params))

    def make_row_counting_booster(*args, **kwargs):
        booster = boosting.Boosting(*args, **kwargs)
        vars(booster).update(_counts_rows=True, _least_leaf=1)
        return booster

    monkeypatch.setattr(classifiers, "Boosting", make_row_counting_booster)
    assert weight_only_nodes == nodes(TrainedModel.fit(family, training, params))


def test_validation_loss_needs_extra_pass_only_after_last_round(training, passes):
    model = TrainedModel.fit(
        families.EARLY_STOPPED_BOOSTING, training, {"rounds": 4, "max_depth": 1}
    )
    assert model.classifier.rounds == 4 and len(passes) == 4 + 1


def test_histograms_skip_nodes_too_small_to_split(training, passes):
    params = {"rounds": 1, "max_depth": 10, "min_leaf": NUM_ROWS // 3 + 1}
    model = TrainedModel.fit(families.GRADIENT_BOOSTING, training, params)
    assert [len(split) for split, _ in nodes(model)] == [3, 3, 3] and len(passes) == 1


def test_router_locates_only_sampled_rows_in_target_nodes():
    bins = trees.Bins([2], [[0.5, 1.5]])
    split = np.array([2, 1, 3, -1, -1, -1, -1])
    router = trees.TreeRouter(
        bins, bins.of(np.c_[[0.0, 0.5, 1.0, 2.0, 2.0]], np.c_[[1, 0, -1, 1, -1]])
    )
    row_indices, node_positions = router.locate(
        trees.get_node_paths(split, np.array([3, 6])), np.arange(5) != 3
    )
    assert (row_indices.tolist(), node_positions.tolist()) == ([0, 4], [0, 1])


def test_forest_over_position_limit_trains_identical_trees_in_batches(
    training, monkeypatch, passes
):
    params = {"trees": 4, "max_depth": 2}
    unbatched_nodes = nodes(TrainedModel.fit(families.RANDOM_FOREST, training, params))
    unbatched_passes = len(passes)
    monkeypatch.setattr(classifiers, "_TASK_POSITIONS", 0)
    assert (
        nodes(TrainedModel.fit(families.RANDOM_FOREST, training, params))
        == unbatched_nodes
    )
    assert len(passes) - unbatched_passes > 2 * unbatched_passes


def test_pickled_blocks_use_one_byte_per_low_cardinality_feature_and_round_trip():
    n_rows, rng = 20_000, np.random.default_rng(3)
    bins = trees.Bins([3, 0, 600], [np.linspace(-2, 2, 31)] * 10)
    codes = np.c_[
        rng.integers(-1, 3, n_rows),
        np.full(n_rows, -1),
        rng.choice([-1, *range(3, 603)], n_rows),
    ]
    labels = trees.downcast_unsigned(rng.integers(0, 3, n_rows))
    validation_mask = rng.random(n_rows) < 0.1
    block = trees.ExampleBlock(
        5, bins.of(rng.normal(size=(n_rows, 10)), codes), labels, validation_mask
    )
    serialized = pickle.dumps(pickle.loads(pickle.dumps(block)))
    assert len(serialized) < 16 * n_rows
    for name in ("number", "binned", "labels", "held_out"):
        np.testing.assert_array_equal(
            getattr(pickle.loads(serialized), name), getattr(block, name), strict=True
        )
