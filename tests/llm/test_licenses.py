"""Tests that check the positional index against brute-force template matching. All license notices are synthetic."""

import random
import re

import pytest

from lodgelens.definitions import load_sql_definition
from lodgelens.llm import queries
from lodgelens.llm.licenses import (
    LICENSE_WORD_PATTERN,
    TEMPLATES,
    LicenseTemplate,
    scan_licenses,
)
from tests.llm.corpus import documents, edge_case_rows
from tests.support.frames import assert_same_rows, values


def scan_notices(spark, texts, *templates):
    docs = documents(spark, [(i, text, None) for i, text in enumerate(texts)])
    return values(scan_licenses(docs, templates or TEMPLATES), "notices")


def test_each_template_matches_its_own_text(spark):
    texts = [
        "See:\n" + re.sub("[{}]", "", template.wording).upper()
        for template in TEMPLATES
    ]
    for i, notices in enumerate(scan_notices(spark, texts)):
        assert [tuple(notice) for notice in notices] == [
            (1, i, TEMPLATES[i].label, 1.0)
        ]


def test_optional_words_may_differ_but_mandatory_words_must_match(spark):
    prefix = "Permission is hereby granted, free of charge, to any "
    texts = [
        prefix + "person obtaining a copy of this dataset",
        prefix.replace("free", "void") + "person obtaining a copy of this software",
        prefix + "cat",
        "by nc",
        "under the MİT license",
    ]
    partial_matches, *other_results = scan_notices(spark, texts)
    assert [notice.label for notice in partial_matches] == [
        "mit"
    ] and 0.7 < partial_matches[0].score < 1
    assert other_results == [[]] * 4


def test_finds_all_overlapping_matches(spark):
    rng = random.Random(1)
    phrases = ["a a", "a b a b", "b", "c a c c a"]
    texts = [
        "".join(rng.choice(["a ", "A-", "b_", "c\n", "é"]) for _ in range(300))
        for _ in range(10)
    ]
    for text, notices in zip(
        texts,
        scan_notices(
            spark,
            texts,
            *(LicenseTemplate(phrase, f"{{{phrase}}}") for phrase in phrases),
        ),
    ):
        tokens = re.findall(LICENSE_WORD_PATTERN, text.lower())
        suffixes = [" ".join(tokens[pos:]) + " " for pos in range(len(tokens))]
        expected = [
            (pos, phrase)
            for pos, suffix in enumerate(suffixes)
            for phrase in phrases
            if suffix.startswith(phrase + " ")
        ]
        assert [(notice.start, notice.label) for notice in notices] == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*edge_case_rows(), (1, "cc by nc " * 20_000, None)]
    scanned = scan_licenses(documents(spark, rows))
    assert scanned.count() == len(rows)
    assert_same_rows(
        scanned.where("size(notices) > 0").selectExpr("n_words", "size(notices)"),
        [(60_000, 20_000)],
    )
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rejects_template_without_mandatory_phrase(spark):
    with pytest.raises(ValueError, match="mandatory"):
        scan_notices(spark, [], LicenseTemplate("vague", "some licence"))


def test_stored_documents_match_sql_without_udfs_or_joins(
    spark, data_dir, corpus_duck, stored_texts, capsys
):
    actual = queries.license_notices(spark, data_dir)
    expected = corpus_duck.sql(load_sql_definition("license_phrases"))
    assert_same_rows(actual.select(expected.columns), expected.fetchall())
    gpl_doc_ids = {
        doc_id
        for doc_id, text in stored_texts.items()
        if "General Public License, version 3" in (text or "")
    }
    assert gpl_doc_ids and gpl_doc_ids <= {
        row.doc_id for row in actual.where("contains(labels, 'gpl-3')").collect()
    }
    actual.explain()
    assert not re.search("Python|Arrow|Pandas|Join", capsys.readouterr().out)
