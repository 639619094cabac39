"""Tests for nearest-neighbour search, SMOTE and k-NN against a brute-force reference."""

import json
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from lodgelens import schemas
from lodgelens.functions.vectors import Points, find_k_nearest
from lodgelens.models.encoding import TrainingSet
from lodgelens.plans.balancing import queries
from lodgelens.plans.balancing.job import balance_examples
from lodgelens.plans.training.queries import knn_classifier
from lodgelens.sources.tables import table_path
from tests.support.examples import (
    CLASSES,
    Dense,
    generate_examples,
    load_complete_examples,
)
from tests.support.frames import assert_same_rows, records, override_size_limits


@pytest.fixture(scope="module")
def dense(data_dir):
    return Dense.of(load_complete_examples(data_dir))


@pytest.fixture(scope="module")
def odd_examples():
    """Return examples where a third share one vector across labels, plus an outlier and a row with a null feature."""
    examples = generate_examples(400)
    duplicates = [
        examples[0] | {"example_id": 1000 - i, "rating_category": CLASSES[i % 3]}
        for i in range(200)
    ]
    edge_cases = [
        examples[1] | {"example_id": -5, "log_price": 1e6},
        examples[2] | {"example_id": 0, "bedrooms": None},
    ]
    return examples + duplicates + edge_cases


@pytest.fixture(scope="module")
def odd_training(spark, odd_examples):
    return TrainingSet.of(records(spark, schemas.EXAMPLES, odd_examples))


def count_other_class_neighbours(dense, row):
    return int((dense.labels[dense.nearest(row, 10)] != dense.labels[row]).sum())


def find_tomek_links(dense):
    nearest = [dense.nearest(row, 1)[0] for row in range(len(dense.ids))]
    return [
        (a, b)
        for a, b in enumerate(nearest)
        if a < b and nearest[b] == a and dense.labels[a] != dense.labels[b]
    ]


def interpolate_sample(dense, row):
    base, neighbour = (
        dense.vectors[dense.row(example_id)]
        for example_id in (row.base_id, row.neighbour_id)
    )
    return base + row.gap * (neighbour - base)


def check_synthetic_samples(dense, rows, ratio_pct):
    class_sizes = Counter(dense.labels)
    target_size = max(class_sizes.values()) * ratio_pct // 100
    expected_keys = [
        (label, i + 1)
        for label, size in class_sizes.items()
        for i in range(target_size - size)
    ]
    assert sorted((row.rating_category, row.serial_no) for row in rows) == sorted(
        expected_keys
    )
    rank_counts = Counter()
    for row in rows:
        base = dense.row(row.base_id)
        assert dense.labels[base] == row.rating_category and 0 <= row.gap < 1
        rank_counts[
            list(dense.ids[dense.nearest(base, 5, same_class=True)]).index(
                row.neighbour_id
            )
        ] += 1
        np.testing.assert_allclose(
            row.scaled, interpolate_sample(dense, row)[-10:], atol=1e-9
        )
    assert np.mean([row.gap for row in rows]) == pytest.approx(0.5, abs=0.07)
    assert all(
        rank_counts[rank] / len(rows) == pytest.approx(0.2, abs=0.08)
        for rank in range(5)
    )


@pytest.mark.parametrize(
    ("metric", "same_class", "rows_per_task"),
    [
        ("euclidean", False, 10**6),
        ("manhattan", True, 10**6),
        ("euclidean", True, 64),
        ("manhattan", False, 64),
    ],
)
def test_search_is_exact_with_duplicates_ties_and_skewed_cells(
    spark, odd_examples, odd_training, metric, same_class, rows_per_task
):
    dense = Dense.of(load_complete_examples(odd_examples))
    power = 2 if metric == "euclidean" else 1
    expected = [
        (int(dense.ids[row]), rank, int(dense.ids[neighbour]))
        for row in range(len(dense.ids))
        for rank, neighbour in enumerate(
            dense.nearest(row, 4, same_class, power), start=1
        )
    ]
    with override_size_limits(
        spark, small_table_rows=1000, rows_per_task=rows_per_task
    ):
        table = odd_training.table
        actual = odd_training.encoding.search(metric, same_class).nearest(
            table.frame, table, 4, skip_self=True
        )
        assert_same_rows(
            actual.select("example_id", "neighbour_rank", "neighbour_id"), expected
        )


def test_smote(spark, data_dir, dense):
    check_synthetic_samples(
        dense, queries.smote_oversample(spark, data_dir).collect(), 100
    )


def test_borderline_smote_only_oversamples_danger_set(spark, data_dir, dense):
    rows = queries.borderline_smote(spark, data_dir).collect()
    check_synthetic_samples(dense, rows, 60)
    assert all(
        5 <= count_other_class_neighbours(dense, dense.row(row.base_id)) <= 9
        for row in rows
    )


def test_smote_tomek_removes_exactly_the_tomek_links(spark, data_dir, dense):
    members = sorted(
        queries.smote_tomek_balance(spark, data_dir).collect(), key=lambda row: row[:2]
    )
    target_size = max(Counter(dense.labels).values()) * 6 // 10
    for label in dense.classes:
        class_rows, original_ids = [
            row for row in members if row.rating_category == label
        ], dense.ids[dense.labels == label]
        assert [row.member_no for row in class_rows] == list(
            range(1, max(target_size, len(original_ids)) + 1)
        )
        assert [
            row.base_id
            for row in class_rows[: len(original_ids)]
            if not row.is_synthetic
        ] == original_ids.tolist()
    vectors = [
        (
            interpolate_sample(dense, row)
            if row.is_synthetic
            else dense.vectors[dense.row(row.base_id)]
        )
        for row in members
    ]
    oversampled = Dense(
        np.arange(len(members)),
        np.array([row.rating_category for row in members]),
        np.array(vectors),
    )
    assert {i for i, row in enumerate(members) if row.removed} == set(
        np.ravel(find_tomek_links(oversampled))
    )


def test_balancing_output_is_complete_and_deterministic(spark, tiny_dir, tmp_path):
    dense = Dense.of(load_complete_examples(tiny_dir))
    path = table_path(tiny_dir, "train_examples")
    members = balance_examples(
        spark, path, str(tmp_path), "smote_tomek"
    ).members.collect()
    written = {
        row.example_id: row
        for row in spark.read.parquet(str(tmp_path / "balanced")).collect()
    }
    retained_rows = [row for row in members if not row.removed]
    assert len(written) == len(retained_rows)
    for row in retained_rows:
        vector = (
            interpolate_sample(dense, row)
            if row.is_synthetic
            else dense.vectors[dense.row(row.example_id)]
        )
        np.testing.assert_allclose(
            written[row.example_id].features.toArray(), vector, atol=1e-9
        )
    before = Counter(dense.labels)
    after = Counter(row.rating_category for row in written.values())
    report = json.loads((tmp_path / "class_sizes.json").read_text())
    assert report == {
        label: {"before": before[label], "after": after[label]}
        for label in dense.classes
    }

    with override_size_limits(spark, small_table_rows=20, rows_per_task=400):
        rerun_df = balance_examples(
            spark, path, str(tmp_path / "again"), "smote_tomek"
        ).members
    assert_same_rows(rerun_df.select(*members[0].asDict()), members)


def test_calibration_restores_recall_lost_with_fixed_reach(spark):
    points = pd.DataFrame(
        np.random.default_rng(1).normal(size=(6000, 4)), columns=list("abcd")
    )
    points /= points.std(ddof=0)
    examples = spark.createDataFrame(
        points.assign(example_id=points.index, rating_category="only")
    )
    training, points = TrainingSet.of(examples, [], list("abcd")), points.to_numpy()
    kth_distances = np.array(
        [np.partition(np.linalg.norm(points - point, axis=1), 5)[5] for point in points]
    )

    def compute_recall(search):
        neighbours = search.nearest(
            training.table.frame, training.table, 5, skip_self=True
        ).toPandas()
        return (
            neighbours.distance <= kth_distances[neighbours.example_id] + 1e-9
        ).mean()

    fixed = training.encoding.search(reach=0.01)
    calibrated = fixed.calibrated(training.table, 5)
    assert (
        compute_recall(fixed) < 0.93 <= compute_recall(calibrated)
        and calibrated.reach < 1
    )


def test_knn_classifier(spark, data_dir, dense):
    test = Dense.of(
        load_complete_examples(data_dir, "test_examples"),
        load_complete_examples(data_dir),
    )
    probabilities = [dense.vote(vector) for vector in test.vectors]
    predicted = [str(dense.classes[p.round(9).argmax()]) for p in probabilities]
    expected = zip(
        test.ids.tolist(), test.labels.tolist(), predicted, map(list, probabilities)
    )
    assert_same_rows(knn_classifier(spark, data_dir), expected)


@pytest.mark.parametrize("power", [1, 2])
@pytest.mark.parametrize("blended", [False, True])
def test_pruning_skips_most_distance_computations_and_stays_exact(
    monkeypatch, power, blended
):
    rng = np.random.default_rng(5)
    num_rows = 5000
    k = 5
    numeric_features = np.c_[
        rng.normal(size=(num_rows, 5)).round(1), rng.integers(0, 3, (num_rows, 3))
    ]
    numeric_features[[0, -1], 0] = 1e6
    codes = rng.integers(0, [3, 40], (num_rows, 1 + blended, 2)) * [1, 64] + [-1, 2]
    weights = np.ones(codes.shape)
    if blended:
        is_mixed = (codes[:, 0] != codes[:, 1]) & (rng.random((num_rows, 2)) < 0.1)
        codes[:, 1], weights[:, 1] = np.where(
            is_mixed, codes[:, 1], -1
        ), is_mixed * rng.random((num_rows, 2))
        weights[:, 0] -= weights[:, 1]
    points = Points(numeric_features, codes.astype(np.int32), weights * (codes >= 0))
    queries = points[np.arange(1000)]
    candidates = points[np.arange(900, num_rows)]
    costs = queries.costs_to(candidates, power)
    expected = np.argsort(costs.round(9), axis=1, kind="stable")[:, :k]

    computed_costs = []

    def spy_on(cost_fn):
        return lambda *args: computed_costs.append(result := cost_fn(*args)) or result

    for name in ("costs_to", "paired_costs"):
        monkeypatch.setattr(Points, name, spy_on(getattr(Points, name)))
    query_idx, neighbour_idx, actual_costs = find_k_nearest(
        queries, candidates, np.full(1000, np.inf), k, power, 1.0
    )
    assert neighbour_idx.tolist() == expected.ravel().tolist()
    np.testing.assert_allclose(
        actual_costs, costs[query_idx, neighbour_idx], atol=1e-12
    )
    assert sum(batch.size for batch in computed_costs) < 0.15 * costs.size
