"""Test source mixing targets against iterative redistribution, and the invariants of dependent rounding."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lodgelens.llm import mixing, queries
from tests.llm.corpus import documents, edge_case_rows, random_words, words
from tests.support.frames import assert_same_rows, read_stored_rows


def expected_targets(sizes, weights, budget=1.0):
    capped = set()
    while len(capped) < len(sizes):
        remaining_budget = budget * sum(sizes.values()) - sum(
            3 * sizes[name] for name in capped
        )
        scale = remaining_budget / sum(
            weights[name] for name in sizes if name not in capped
        )
        if not (
            over_cap := {
                name
                for name in sizes
                if name not in capped and scale * weights[name] > 3 * sizes[name]
            }
        ):
            break
        capped |= over_cap
    return {
        name: 3.0 * sizes[name] if name in capped else scale * weights[name]
        for name in sizes
    }


def assert_valid_plan(rows, plan_rows):
    """Validate ``plan_rows``, given as (source, size, target, copies, sampled words) for each document."""
    sizes, by_source = Counter(), defaultdict(list)
    for _, text, source in rows:
        sizes[source] += len(words(text))
    for source, *metrics in plan_rows:
        by_source[source].append(metrics)
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name))
    for source, target in expected_targets(
        sizes, {name: i % 3 + 1 for i, name in enumerate(sorted_sources)}
    ).items():
        size, planned_target, copies, sampled_words = np.array(by_source[source]).T
        rate = target / max(sizes[source], 1)
        assert planned_target == pytest.approx(target)
        assert abs(sampled_words.sum() - target) <= size.max()
        assert (
            set(copies[size > 0]) <= {math.floor(rate), math.ceil(rate)}
            and not copies[size == 0].any()
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = (
        ["hot"] * 300
        + ["Z"] * 100
        + ["é"] * 2
        + ["\U0001f600"] * 150
        + ["\uff5e"] * 150
    )
    regular_rows = [
        (i, "w " * rng.randint(1, 400), source) for i, source in enumerate(sources)
    ]
    return [*regular_rows, *edge_case_rows(), (-1, "", "mute")]


def test_deep_tree_plan_meets_targets_regardless_of_partitioning(spark, rows):
    docs = documents(spark, rows)
    plan, repartitioned_plan = (
        mixing.plan_mix(df, (1, 2, 3), block=6) for df in (docs, docs.repartition(3))
    )
    assert_valid_plan(
        rows,
        plan.selectExpr(
            "source", "size", "target", "copies", "size * copies * n_rows"
        ).collect(),
    )
    assert_same_rows(plan, repartitioned_plan)


def test_mix_corpus_upsamples_whole_rows_by_named_weights(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (2, "c d e f", None),
        (3, "g h i j", "unnamed"),
    ]
    docs = documents(spark, rows)
    mixed_df = mixing.mix_corpus(docs, {"x": 1, None: 100}, budget=2.0)
    assert mixed_df.dtypes == docs.dtypes
    assert_same_rows(
        mixed_df.select("doc_id", "text", "source"), rows[:2] + [rows[2]] * 3
    )


def test_rounding_preserves_total_and_expected_values():
    sizes = np.array([1, 2, 5, 5, 20])
    probabilities = np.array([0.3, 0.9, 0.5, 0.1, 0.6])
    rng, outcomes = np.random.default_rng(1), []
    for _ in range(3000):
        node = {
            "no": range(5),
            "size": sizes,
            "spare": sizes * probabilities,
            "draw": rng.random(5),
        }
        node |= {"n_rows": [1] * 5, "copies": [0] * 5, "nodes": [2] * 5}
        node = mixing._round_node_copies(pa.table(node)).sort_by("no")
        assert node["spare"].null_count == 4
        outcomes.append(
            node["copies"].to_numpy() + node["spare"].fill_null(0).to_numpy() / sizes
        )
    np.testing.assert_allclose(np.array(outcomes) @ sizes, probabilities @ sizes)
    np.testing.assert_allclose(np.mean(outcomes, axis=0), probabilities, atol=0.03)


def test_empty_input(spark):
    assert mixing.mix_corpus(documents(spark, []), (1, 2)).collect() == []


def test_stored_documents(spark, data_dir):
    stored = {
        row["doc_id"]: (row["doc_id"], row["text"], row["source"])
        for row in read_stored_rows(data_dir, "documents")
    }
    actual = queries.source_mix(spark, data_dir).collect()
    assert {row.doc_id: row.size for row in actual} == {
        doc_id: len(words(text)) for doc_id, text, _ in stored.values()
    }
    assert_valid_plan(
        stored.values(),
        [
            (stored[row.doc_id][2], row.size, row.target, row.copies, row.taken)
            for row in actual
        ],
    )


def test_report_preserves_duplicate_rows_and_caps_copies_at_three(
    spark, tmp_path, either_size
):
    rows = [(i, " ".join(random_words(20, i)), "large") for i in range(200)]
    rows += (
        [(500, "said again", "small")] * 90
        + [(None, "no id", None)] * 2
        + [(501, None, "small")] * 2
    )
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = queries.source_mix(spark, str(tmp_path)).collect()
    assert Counter(row.doc_id for row in report) == Counter(row[0] for row in rows)
    assert all(row.taken <= 3 * row.size for row in report)
    assert {
        (row.source_size, row.target, row.taken) for row in report if row.doc_id == 500
    } == {(180, 540.0, 6)}
