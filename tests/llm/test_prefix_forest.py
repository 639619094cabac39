"""Test nearest-neighbour search with the hash-prefix forest against brute-force search."""

import math

import numpy as np
from pyspark.sql import functions as F

from lodgelens.llm import queries
from lodgelens.llm.prefix_forest import PrefixForest, nearest_by_inner_product
from tests.llm.corpus import with_clashing_columns
from tests.support.frames import assert_same_rows, read_stored_rows, table


def embeddings(spark, rows):
    return with_clashing_columns(
        table(spark, "vec_id bigint, embedding array<float>", rows)
    )


def recall(results, vectors, every, k):
    """Validate the ranking and scores, and return recall@k."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    results = results.toPandas().sort_values("rank")
    hits = 0
    assert set(results.query_id) == {
        vec_id for vec_id in vectors if vec_id % every == 0
    }
    for query_id, neighbours in results.groupby("query_id"):
        scores = dict(zip(ids, matrix @ matrix[ids == query_id][0]))
        del scores[query_id]
        assert (
            neighbours["rank"].tolist() == list(range(1, k + 1))
            and neighbours.vec_id.is_unique
        )
        assert neighbours.equals(
            neighbours.sort_values(["score", "vec_id"], ascending=[False, True])
        )
        np.testing.assert_allclose(
            neighbours.score,
            [scores[vec_id] for vec_id in neighbours.vec_id],
            rtol=1e-12,
        )
        hits += (neighbours.score >= sorted(scores.values())[-k] - 1e-9).sum()
    return hits / len(results)


def test_recall_across_shards_with_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(6000, 24)) * rng.lognormal(sigma=0.4, size=(6000, 1))
    matrix[1::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    is_query = F.expr("vec_id % 10 = 0")
    neighbours_df = nearest_by_inner_product(
        embeddings(spark, vectors.items()), is_query, k=10, shard_values=10**5
    )
    assert recall(neighbours_df, vectors, every=10, k=10) >= 0.9


def test_bottom_up_search_covers_query_cluster_with_few_candidates():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(100, 32)), 20, axis=0) + rng.normal(
        scale=0.2, size=(2000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for cluster, candidate_masks in enumerate(
        PrefixForest(vectors, trees=16, seed=1).ascents(vectors[::20])
    ):
        assert (
            next(
                mask for mask in candidate_masks if mask[20 * cluster :][:20].all()
            ).mean()
            < 0.1
        )


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -1.0]),
        (2, [2.0, -1.0]),
        (1, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [9.0, None],
        [9.0, math.nan],
        [math.inf, 1.0],
        [9.0, 9.0, 9.0],
    ]
    rows = [
        *valid_rows,
        (None, [9.0, 9.0]),
        *((20 * i, vector) for i, vector in enumerate(invalid_vectors, start=1)),
    ]
    neighbours_df = nearest_by_inner_product(
        embeddings(spark, rows), F.expr("vec_id % 20 = 0"), 20
    )
    assert_same_rows(neighbours_df, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)])


def test_empty_input(spark):
    assert (
        nearest_by_inner_product(embeddings(spark, []), F.lit(True), 5).collect() == []
    )


def test_stored_embeddings(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_stored_rows(data_dir, "embeddings")
        if row["embedding"]
    }
    neighbours_df = queries.nearest_embeddings(spark, data_dir)
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert recall(neighbours_df, vectors, every=20, k=20) >= 0.9
