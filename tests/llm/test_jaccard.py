"""Tests that check the grouped prefix-filter join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import pytest

from lodgelens.definitions import load_sql_definition
from lodgelens.llm import queries
from lodgelens.llm.components import connected_components
from lodgelens.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from tests.llm.corpus import (
    documents,
    make_near_duplicate,
    edge_case_rows,
    random_words,
    words,
)
from tests.support.frames import assert_same_rows, table


def brute_force(rows, length, threshold):
    """Yield the document id, shingle count, component id and neighbor count for each row."""
    tokenized = [words(text, lower=True) for _, text, _ in rows]
    shingle_sets = [
        {
            tuple(tokens[i : i + length])
            for i in range(max(len(tokens) - length + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    neighbors = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and (n := len(a & b)) >= threshold * (len(a) + len(b) - n)
        }
        for i, a in enumerate(shingle_sets)
    ]
    for index, (doc_id, _, _) in enumerate(rows):
        visited, frontier = set(), {index}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[node] for node in frontier)) - visited
        member_ids = [rows[node][0] for node in visited if rows[node][0] is not None]
        yield doc_id, len(shingle_sets[index]), min(member_ids, default=None), len(
            neighbors[index]
        )


def assert_matches_brute_force(spark, rows, length=5, threshold="0.8", **options):
    actual = cluster_by_jaccard(
        documents(spark, rows), length, float(threshold), counters=4096, **options
    )
    expected = brute_force(rows, length, Fraction(threshold))
    assert_same_rows(
        actual.select("doc_id", "n_shingles", "component_id", "n_links"), expected
    )


def test_handles_dense_cluster_chain_threshold_boundary_and_edge_case_rows(spark):
    original = random_words(150, 1)
    chain_words = random_words(400, 2)
    texts = [make_near_duplicate(original, seed % 6, seed) for seed in range(70)]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 9)]
    texts += [random_words(104, 3)[:length] for length in (104, 84)] + [
        random_words(104, 4)[:length] for length in (104, 83)
    ]
    texts += [["A", "b", "c"], ["a", "B", "c"], ["a", "b", "b", "c"], ["É"], ["é"]]
    rows = [(37 * i % 200, " ".join(text), "web") for i, text in enumerate(texts)]
    assert_matches_brute_force(spark, rows + edge_case_rows(), block_shingles=6000)


def test_handles_small_sets_with_shared_prefixes_and_buckets(spark, as_if_large):
    rows = [
        (i, " ".join(random_words(4 + i % 9, i, vocabulary=14)), None)
        for i in range(120)
    ]
    assert_matches_brute_force(
        spark, rows, length=1, threshold="0.7", block_shingles=8000
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = " ".join(random_words(100, 1))
    rows = [
        (5, text, "a"),
        (2, text + " more", "b"),
        (2, text + " more", "b"),
        (None, text, "c"),
        (7, "", "a"),
    ]
    docs = documents(spark, [*rows, (8, None, None), (None, "alone", None)])
    deduplicated = drop_near_duplicates(docs, counters=64)
    assert deduplicated.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated.select("doc_id", "source"),
        [(2, "b"), (7, "a"), (8, None), (None, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_jaccard(documents(spark, []), counters=64).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        cluster_by_jaccard(documents(spark, []), threshold=0)


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(1000), 200)
    star = range(2000, 2100)
    edges = [*zip(chain, chain[1:]), *((leaf, 2050) for leaf in star), (5000, 5000)]
    expected = [
        *((node, min(chain)) for node in chain),
        *((leaf, 2000) for leaf in star),
    ]
    assert_same_rows(
        connected_components(table(spark, "a int, b int", edges)), expected
    )


def test_clusters_match_sql_on_stored_documents(spark, data_dir, corpus_duck):
    expected = corpus_duck.sql(load_sql_definition("near_duplicate_classes")).fetchall()
    assert_same_rows(queries.near_duplicate_classes(spark, data_dir), expected)
