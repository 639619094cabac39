"""Test seed-and-extend substring deduplication against brute-force window comparison."""

import pytest

from lodgelens.definitions import load_sql_definition
from lodgelens.llm import queries
from lodgelens.llm.substrings import remove_duplicate_substrings, without_repeats
from tests.llm.corpus import (
    documents,
    make_near_duplicate,
    edge_case_rows,
    random_words,
    words,
)
from tests.support.frames import assert_same_rows, index_by_key


def brute_force(rows, window):
    """Yield the document ID, word count, removed word count and remaining text for each row."""
    tokenized = [(doc_id, words(text)) for doc_id, text, _ in rows]
    first_doc_ids = {}
    for doc_id, tokens in sorted(doc for doc in tokenized if doc[0] is not None):
        for i in range(len(tokens) - window + 1):
            first_doc_ids.setdefault(tuple(tokens[i : i + window]), doc_id)
    for doc_id, tokens in tokenized:
        starts = range(len(tokens) - window + 1) if doc_id is not None else ()
        removed = {
            i + k
            for i in starts
            if first_doc_ids[tuple(tokens[i : i + window])] < doc_id
            for k in range(window)
        }
        yield doc_id, len(tokens), len(removed), " ".join(
            word for i, word in enumerate(tokens) if i not in removed
        )


def assert_matches_brute_force(spark, rows, window=50, anchor=16):
    deduplicated = remove_duplicate_substrings(
        documents(spark, rows), window, anchor
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(words(row.text)))
        for row in deduplicated
    ]
    assert_same_rows(actual, brute_force(rows, window))
    assert all(
        sum(span.end - span.start for span in row.repeats) == row.n_removed
        for row in deduplicated
    )


def test_near_duplicates_shared_passages_and_edge_cases(spark, as_if_large):
    passage = random_words(55, 1)
    original = random_words(900, 2)
    texts = [
        random_words(seed % 40, seed)
        + passage[seed % 8 :]
        + random_words(20, -seed - 100)
        for seed in range(10, 110)
    ]
    texts += [
        make_near_duplicate(make_near_duplicate(original, 4, seed % 3), seed % 4, seed)
        for seed in range(20)
    ]
    texts += [
        random_words(30_000, 9102)[start : start + 300] for start in (0, 255, 29_700)
    ]
    assert_matches_brute_force(
        spark,
        [(37 * i % 200, " ".join(text), "web") for i, text in enumerate(texts)]
        + edge_case_rows(),
    )


@pytest.mark.parametrize(("window", "anchor"), [(9, 2), (12, 12)])
def test_two_word_vocabulary_where_most_first_occurrences_differ(spark, window, anchor):
    assert_matches_brute_force(
        spark,
        [(i, " ".join(random_words(5 * i, i, vocabulary=2)), None) for i in range(24)],
        window,
        anchor,
    )


def test_preserves_whitespace_and_drops_fully_duplicated_documents(spark):
    input_texts = ["a b c", "x\ta  b c\ny\n\nz a b c ", "a b\nc", None, " a b "]
    docs = documents(
        spark,
        [(doc_id, text, None) for doc_id, text in enumerate(input_texts, start=1)],
    )
    deduplicated_df = without_repeats(docs, window=3, anchor=2)
    assert deduplicated_df.dtypes == docs.dtypes
    texts = {
        doc_id: row.text
        for doc_id, row in index_by_key(deduplicated_df, "doc_id").items()
    }
    assert texts == {1: "a b c", 2: "x\ty\n\nz", 4: None, 5: " a b "}


def test_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_rejects_anchor_longer_than_window(spark):
    with pytest.raises(ValueError, match="anchor"):
        remove_duplicate_substrings(documents(spark, []), window=5, anchor=6)


def test_stored_documents(spark, data_dir, corpus_duck):
    expected = corpus_duck.sql(load_sql_definition("repeated_passages")).fetchall()
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)
