"""Test quality heuristics against brute force, and likelihood-ratio scoring on documents outside the trusted set."""

import math
import re
from collections import Counter

import pytest

from lodgelens.llm import queries
from lodgelens.llm.quality import QualityModel, score_quality
from tests.llm.corpus import documents, edge_case_rows, random_words, words
from tests.support.frames import (
    assert_same_rows,
    index_by_key,
    read_stored_rows,
    table,
    values,
)

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def counts(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        tokens
    ) < 50 or 2 * n_repeated > len(tokens)
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_match_brute_force_on_edge_cases(spark):
    rows = [
        *edge_case_rows(),
        (1, "a <b>\n \n \na <b>\na <b>\r\n#\n#", None),
        (2, "a a a a", None),
        (3, "a b", None),
    ]
    rows += [
        (10 + i, " ".join(random_words(48 + i, i, vocabulary=6)), None)
        for i in range(10)
    ]
    docs = documents(spark, rows)
    scored_df = score_quality(
        docs, QualityModel.fit(docs, trusted=docs.limit(0), buckets=64)
    )
    assert_same_rows(
        scored_df.select(COUNT_COLUMNS),
        [counts(doc_id, text) for doc_id, text, _ in rows],
    )
    assert scored_df.where("kept = base_failed OR quality_score <> 0").isEmpty()


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    docs = documents(
        spark, [(1, "good text", None), (2, "bad text", None), (3, None, None)]
    )
    model = QualityModel.fit(
        docs,
        table(spark, "doc_id int", [(1,), (1,), (None,)]),
        buckets=10_007,
        prior=0.5,
    )
    # Each text has a unique unigram and bigram, plus a unigram that is equally likely under both distributions.
    expected = [2 * math.log(1.5) / 3, 2 * math.log(0.5) / 3, 0]
    assert values(score_quality(docs, model), "quality_score") == pytest.approx(
        expected, abs=1e-3
    )


def test_rejects_low_quality_text_and_keeps_untrusted_clean_text(spark):
    rows = [
        (
            i,
            (" | " if i % 10 == 0 else " ").join(random_words(200, i, vocabulary=300)),
            None,
        )
        for i in range(200)
    ]
    docs = documents(spark, rows)
    scored_df = score_quality(
        docs, QualityModel.fit(docs, docs.where("doc_id % 2 = 1"))
    )
    assert values(scored_df, "kept") == [i % 10 > 0 for i in range(200)]


def test_empty_input(spark):
    docs = documents(spark, [])
    assert score_quality(docs, QualityModel.fit(docs, docs, buckets=8)).collect() == []


def test_stored_documents(spark, data_dir, stored_texts, capsys):
    scored_df = queries.text_quality(spark, data_dir)
    rows = index_by_key(scored_df, "doc_id")
    assert_same_rows(
        [row[: len(COUNT_COLUMNS)] for row in rows.values()],
        [counts(*item) for item in stored_texts.items()],
    )
    labelled = [
        (row["quality"], rows[row["doc_id"]])
        for row in read_stored_rows(data_dir, "labels")
    ]
    matches_label = [
        row.kept == quality
        for quality, row in labelled
        if quality is not None and not row.base_failed
    ]
    assert sum(matches_label) >= 0.95 * len(matches_label)
    symbol_free_kept = [
        row.kept for row in rows.values() if not row.base_failed and row.n_symbols == 0
    ]
    assert sum(symbol_free_kept) >= 0.98 * len(symbol_free_kept)
    scored_df.explain()
    assert not re.search("Python|Arrow|Pandas|Join", capsys.readouterr().out)
