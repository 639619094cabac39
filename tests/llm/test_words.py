"""Test byte-level word splitting and hashing, and array aggregation across partitions."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lodgelens.llm.tasks import map_batches, sum_over_partitions
from lodgelens.llm.words import Words, rolling_hashes
from tests.llm.corpus import words

PIECES = st.sampled_from(
    ["a", "A", "É", "\x00", " ", "\n", "\x0b", "\x1c", "\xa0", "abcdefgh", "z" * 31]
)
TEXTS = st.lists(st.none() | st.lists(PIECES, max_size=12).map("".join), max_size=6)


@settings(deadline=None)
@given(TEXTS, st.booleans(), st.integers(1, 5))
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, lower, length):
    tokenized = Words.of(pa.array(texts, pa.string()), lower)
    expected = [words(text, lower) for text in texts]
    assert tokenized.counts.tolist() == [len(tokens) for tokens in expected]
    ngrams = [
        tuple(tokens[i : i + length])
        for tokens in expected
        for i in range(len(tokens) - length + 1)
    ]
    hashes = rolling_hashes(tokenized.hashes(), length)[
        tokenized.run_starts(length)[0]
    ].tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_sums_arrays_over_empty_and_non_empty_partitions(spark):
    def count_ids(batches):
        return sum(
            (
                np.bincount(batch["id"].to_numpy() * 9999, minlength=40_000)
                for batch in batches
            ),
            np.ones(40_000),
        )

    totals = sum_over_partitions(spark.range(0, 5, numPartitions=7), count_ids, 40_000)
    assert np.flatnonzero(totals - 7).tolist() == [0, 9999, 19998, 29997, 39996]


def test_batches_are_bounded_in_bytes(spark):
    texts = spark.range(0, 200, numPartitions=1).select(
        F.repeat(F.lit("x"), 100_000).alias("text")
    )
    sizes = [
        row.size
        for row in map_batches(
            texts, lambda batch: {"size": [batch.nbytes]}, "size long"
        ).collect()
    ]
    assert sum(sizes) >= 20_000_000 and max(sizes) < 2_500_000
